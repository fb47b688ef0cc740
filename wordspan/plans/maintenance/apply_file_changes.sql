SELECT doc_id, body, provider, subject, modified_at, NULL::BIGINT AS change_id
FROM corpus_files ANTI JOIN changes USING (doc_id)
UNION ALL
SELECT doc_id, w.body, provider, subject, changed_at, change_id
FROM winning_changes w LEFT JOIN corpus_files USING (doc_id) WHERE NOT is_deleted
