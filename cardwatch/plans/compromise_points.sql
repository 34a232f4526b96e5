WITH uses AS (
    SELECT cano, mchno, label, CAST(locdt AS BIGINT) * 86400 + (loctm // 10000) * 3600
        + (loctm // 100) % 100 * 60 + loctm % 100 AS used_at
    FROM (
        SELECT cano, mchno, locdt, loctm, label FROM txn_train
        UNION ALL SELECT cano, mchno, locdt, loctm, label FROM txn_public
        UNION ALL SELECT cano, mchno, locdt, loctm, NULL FROM txn_private
    )
),
frauds AS (SELECT cano, min(used_at) AS first_fraud FROM uses WHERE label = 1 GROUP BY cano),
shares AS (
    SELECT (SELECT count(*) FROM frauds) / count(DISTINCT cano) AS compromised_share FROM uses
)
SELECT mchno, count(DISTINCT cano) AS cards,
    count(DISTINCT CASE WHEN used_at < first_fraud THEN cano END) AS exposed_cards,
    exposed_cards / cards AS exposed_share,
    exposed_share / any_value(compromised_share) AS lift
FROM uses LEFT JOIN frauds USING (cano) CROSS JOIN shares
GROUP BY mchno
HAVING exposed_cards >= 2
