-- Fraud counts, rate and amount per country over labelled rows.
WITH l AS (
  SELECT *, 'train' AS split FROM txn_train WHERE label IS NOT NULL
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public WHERE label IS NOT NULL
)
SELECT stocn, count(*) AS txns, count(*) FILTER (label = 1) AS frauds,
  count(*) FILTER (label = 1) / count(*) AS fraud_rate,
  coalesce(sum(conam) FILTER (label = 1), 0) AS fraud_amount
FROM l GROUP BY stocn
