-- Holder-merchant-week first and last day on every row.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), b AS (
  SELECT *,
    CAST((floor((locdt - 1) / 7) + 1) * 7 AS INT) AS week,
    CAST(locdt AS BIGINT) * 86400 + CAST(floor(loctm / 10000) AS BIGINT) * 3600
      + (CAST(floor(loctm / 100) AS BIGINT) % 100) * 60 + loctm % 100 AS global_time,
    CAST(CASE WHEN loctm BETWEEN 0 AND 55959 THEN 0 WHEN loctm BETWEEN 60000 AND 95959 THEN 1
      WHEN loctm BETWEEN 100000 AND 145959 THEN 2 WHEN loctm BETWEEN 150000 AND 195959 THEN 3
      WHEN loctm BETWEEN 200000 AND 235959 THEN 4 END AS INT) AS loctm_period
  FROM t
), c AS (
  SELECT *,
    first_value(locdt) OVER w AS locdt_head, last_value(locdt) OVER w AS locdt_tail
  FROM b
  WINDOW w AS (PARTITION BY chid, mchno, week ORDER BY cano, locdt, loctm, txkey, split
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT split, txkey, locdt_head, locdt_tail, locdt_tail - locdt_head AS same_chid_mchno_separate_trans_locdt_diff
FROM c
