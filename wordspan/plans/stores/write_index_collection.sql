SELECT {'word': word, 'blockNo': block_no} AS _id, min(doc_id) AS firstDocId, max(doc_id) AS lastDocId, docFrequency,
       list({'docId': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY word ORDER BY doc_id) - 1) // 128)::INTEGER AS block_no,
           (count(*) OVER (PARTITION BY word))::INTEGER AS docFrequency
    FROM corpus_postings
)
GROUP BY word, block_no, docFrequency
