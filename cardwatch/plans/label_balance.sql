-- Rows, frauds, genuine and unlabelled rows per labelled file.
WITH l AS (
  SELECT 'train' AS split, label FROM txn_train UNION ALL SELECT 'val', label FROM txn_public
)
SELECT split, count(*) AS rows, count(*) FILTER (label = 1) AS positives,
  count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label IS NULL) AS unlabelled,
  CASE WHEN count(*) FILTER (label IN (0, 1)) > 0
    THEN count(*) FILTER (label = 1) / count(*) FILTER (label IN (0, 1)) END AS fraud_share
FROM l GROUP BY split
