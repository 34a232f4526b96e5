-- Most frequent currency and city code per country.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), cur AS (
  SELECT stocn, first(csmcu ORDER BY n DESC, csmcu) AS csmcu_mode FROM (
    SELECT stocn, csmcu, count(*) AS n FROM t WHERE stocn IS NOT NULL AND csmcu IS NOT NULL GROUP BY ALL
  ) GROUP BY stocn
), city AS (
  SELECT stocn, first(scity ORDER BY n DESC, scity) AS scity_mode FROM (
    SELECT stocn, scity, count(*) AS n FROM t WHERE stocn IS NOT NULL AND scity IS NOT NULL GROUP BY ALL
  ) GROUP BY stocn
)
SELECT stocn, csmcu_mode, scity_mode
FROM (SELECT DISTINCT stocn FROM t WHERE stocn IS NOT NULL) LEFT JOIN cur USING (stocn) LEFT JOIN city USING (stocn)
