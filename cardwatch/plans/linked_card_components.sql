-- Holders linked through shared cards, labelled by the smallest holder of the component.
WITH RECURSIVE t AS (
  SELECT chid, cano FROM txn_train UNION ALL SELECT chid, cano FROM txn_public
  UNION ALL SELECT chid, cano FROM txn_private
), e AS (SELECT DISTINCT chid, cano FROM t),
hh AS (SELECT DISTINCT a.chid AS h1, b.chid AS h2 FROM e a JOIN e b USING (cano)),
reach(h, r) AS (
  SELECT h1, h2 FROM hh
  UNION SELECT reach.h, hh.h2 FROM reach JOIN hh ON reach.r = hh.h1
), comp AS (SELECT h AS chid, min(r) AS component FROM reach GROUP BY h),
sizes AS (
  SELECT component, count(DISTINCT e.chid) AS holders, count(DISTINCT e.cano) AS cards
  FROM e JOIN comp USING (chid) GROUP BY component
)
SELECT chid, component, holders, cards FROM comp JOIN sizes USING (component)
