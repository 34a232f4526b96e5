-- Cities under a fifth of their country's rows recoded to -stocn - 1.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), rare_city AS (
  SELECT p.stocn, p.scity FROM (
    SELECT stocn, scity, count(*) AS n FROM t WHERE stocn IS NOT NULL AND scity IS NOT NULL GROUP BY ALL
  ) p JOIN (
    SELECT stocn, count(*) AS tot FROM t WHERE stocn IS NOT NULL AND scity IS NOT NULL GROUP BY stocn
  ) g USING (stocn)
  WHERE p.n / g.tot < 0.2
)
SELECT t.split, t.txkey, CASE WHEN r.scity IS NOT NULL THEN -t.stocn - 1 ELSE t.scity END AS scity
FROM t LEFT JOIN rare_city r ON t.stocn = r.stocn AND t.scity = r.scity
