WITH RECURSIVE
totals AS (SELECT client, sum(amount) AS total FROM enriched WHERE client <> '' GROUP BY client),
holders AS (
    SELECT DISTINCT insurer, policy_no, client FROM enriched
    WHERE client <> '' AND insurer IS NOT NULL AND regexp_matches(policy_no, '[1-9]')
),
links AS (
    SELECT DISTINCT a.client AS here, b.client AS there
    FROM holders a JOIN holders b USING (insurer, policy_no)
),
reached (origin, client) AS (
    SELECT client, client FROM totals
    UNION
    SELECT origin, there FROM reached JOIN links ON here = client WHERE origin < there
)
SELECT client, group_name, count(*) OVER members AS group_size,
    round(sum(total) OVER members, 2) AS group_total
FROM (SELECT client, min(origin) AS group_name FROM reached GROUP BY client)
JOIN totals USING (client)
WINDOW members AS (PARTITION BY group_name)
