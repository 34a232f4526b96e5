-- Card-weeks with two or more labelled frauds.
WITH l AS (
  SELECT *, 'train' AS split FROM txn_train WHERE label IS NOT NULL
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public WHERE label IS NOT NULL
)
SELECT cano, CAST((floor((locdt - 1) / 7) + 1) * 7 AS INT) AS week,
  count(*) FILTER (label = 1) AS frauds, count(*) AS txns,
  min(locdt) FILTER (label = 1) AS first_fraud_locdt, max(locdt) FILTER (label = 1) AS last_fraud_locdt,
  sum(conam) FILTER (label = 1) AS fraud_amount
FROM l GROUP BY ALL HAVING count(*) FILTER (label = 1) >= 2
