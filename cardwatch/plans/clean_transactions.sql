-- All cleaning steps in order over the three files.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), rare AS (SELECT mcc FROM t WHERE mcc IS NOT NULL GROUP BY mcc HAVING count(*) < 2000),
rare_city AS (
  SELECT p.stocn, p.scity FROM (
    SELECT stocn, scity, count(*) AS n FROM t WHERE stocn IS NOT NULL AND scity IS NOT NULL GROUP BY ALL
  ) p JOIN (
    SELECT stocn, count(*) AS tot FROM t WHERE stocn IS NOT NULL AND scity IS NOT NULL GROUP BY stocn
  ) g USING (stocn)
  WHERE p.n / g.tot < 0.2
), s1 AS (
  SELECT t.* EXCLUDE (mcc, scity),
    CASE WHEN t.mcc IN (SELECT mcc FROM rare) THEN -1 ELSE t.mcc END AS mcc,
    CASE WHEN r.scity IS NOT NULL THEN -t.stocn - 1 ELSE t.scity END AS scity
  FROM t LEFT JOIN rare_city r ON t.stocn = r.stocn AND t.scity = r.scity
), s2 AS (
  SELECT * FROM s1 WHERE NOT (split = 'train' AND label IS NOT NULL AND (mcc IS NULL OR stocn IS NULL))
), hm AS (
  SELECT first(hcefg ORDER BY n DESC, hcefg) AS m FROM (
    SELECT hcefg, count(*) AS n FROM s2 WHERE hcefg IS NOT NULL GROUP BY hcefg)
), cm AS (
  SELECT stocn, first(csmcu ORDER BY n DESC, csmcu) AS m FROM (
    SELECT stocn, csmcu, count(*) AS n FROM s2 WHERE stocn IS NOT NULL AND csmcu IS NOT NULL GROUP BY ALL
  ) GROUP BY stocn
), sm AS (
  SELECT stocn, first(scity ORDER BY n DESC, scity) AS m FROM (
    SELECT stocn, scity, count(*) AS n FROM s2 WHERE stocn IS NOT NULL AND scity IS NOT NULL GROUP BY ALL
  ) GROUP BY stocn
)
SELECT s2.* EXCLUDE (stscd, hcefg, csmcu, scity, etymd, ecfg, insfg, bnsfg, ovrlt, flbmk, flg_3dsmk),
  coalesce(s2.stscd, -1) AS stscd,
  coalesce(s2.hcefg, (SELECT m FROM hm)) AS hcefg,
  coalesce(s2.csmcu, cm.m) AS csmcu,
  coalesce(s2.scity, sm.m) AS scity,
  coalesce(s2.etymd, CAST([4, 5, 8][CAST(('0x' || substr(md5('0:' || s2.txkey), 1, 8)) AS BIGINT) % 3 + 1] AS INT)) AS etymd,
  coalesce(ecfg, true) AS ecfg, coalesce(insfg, true) AS insfg, coalesce(bnsfg, true) AS bnsfg,
  coalesce(ovrlt, true) AS ovrlt, coalesce(flbmk, true) AS flbmk, coalesce(flg_3dsmk, true) AS flg_3dsmk
FROM s2 LEFT JOIN cm ON s2.stocn = cm.stocn LEFT JOIN sm ON s2.stocn = sm.stocn
