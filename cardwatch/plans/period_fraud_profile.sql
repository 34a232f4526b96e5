-- Fraud counts and rate per split and day-period band.
WITH l AS (
  SELECT *, 'train' AS split FROM txn_train WHERE label IS NOT NULL
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public WHERE label IS NOT NULL
)
SELECT split, CAST(CASE WHEN loctm BETWEEN 0 AND 55959 THEN 0 WHEN loctm BETWEEN 60000 AND 95959 THEN 1
      WHEN loctm BETWEEN 100000 AND 145959 THEN 2 WHEN loctm BETWEEN 150000 AND 195959 THEN 3
      WHEN loctm BETWEEN 200000 AND 235959 THEN 4 END AS INT) AS loctm_period,
  count(*) AS txns, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 1) / count(*) AS fraud_rate
FROM l GROUP BY ALL
