-- The card's earlier transactions within 24 hours: count and amount.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), b AS (
  SELECT *, CAST(locdt AS BIGINT) * 86400 + CAST(floor(loctm / 10000) AS BIGINT) * 3600
    + (CAST(floor(loctm / 100) AS BIGINT) % 100) * 60 + loctm % 100 AS global_time
  FROM t
)
SELECT split, txkey,
  CASE WHEN global_time IS NULL THEN 0 ELSE count(*) OVER recent END AS txns_24h,
  CASE WHEN global_time IS NULL THEN 0 ELSE coalesce(sum(conam) OVER recent, 0) END AS amount_24h
FROM b
WINDOW recent AS (PARTITION BY cano ORDER BY global_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
