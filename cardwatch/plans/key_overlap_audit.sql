-- Keys in several files or in only one of the validation file and key list.
WITH k AS (
  SELECT txkey, 1 AS a, 0 AS b, 0 AS c, 0 AS d FROM txn_train
  UNION ALL SELECT txkey, 0, 1, 0, 0 FROM txn_public
  UNION ALL SELECT txkey, 0, 0, 1, 0 FROM txn_private
  UNION ALL SELECT txkey, 0, 0, 0, 1 FROM public_keys
), c AS (
  SELECT txkey, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_public, sum(c)::BIGINT AS n_private,
    sum(d)::BIGINT AS n_keys FROM k GROUP BY txkey
)
SELECT * FROM c
WHERE n_train + n_public + n_private > 1 OR n_keys > 1 OR ((n_public = 0) <> (n_keys = 0))
