-- Distinct keys per input file with their occurrences.
SELECT 'txn_train' AS source, txkey, count(*) AS occurrences FROM txn_train GROUP BY txkey
UNION ALL SELECT 'txn_public', txkey, count(*) FROM txn_public GROUP BY txkey
UNION ALL SELECT 'txn_private', txkey, count(*) FROM txn_private GROUP BY txkey
UNION ALL SELECT 'public_keys', txkey, count(*) FROM public_keys GROUP BY txkey
