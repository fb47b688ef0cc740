SELECT word, block_no, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id, doc_frequency,
       list({'doc_id': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY word ORDER BY doc_id) - 1) // 128)::INTEGER AS block_no,
           (count(*) OVER (PARTITION BY word))::INTEGER AS doc_frequency
    FROM corpus_postings
)
GROUP BY ALL
