WITH history AS (
    SELECT name, ltrim(policy_no, '0') AS number, issued_day AS day,
        max(net_premium) FILTER (isfinite(net_premium)) AS premium,
        min(issued_day) OVER (PARTITION BY name, number) AS first_day
    FROM ledger_readings JOIN insurer_forms USING (insurer)
    WHERE issued_day IS NOT NULL AND regexp_matches(policy_no, '[1-9]')
    GROUP BY name, number, issued_day
),
arrivals AS (
    SELECT topic_partition, log_offset, name, ltrim(policy_no, '0') AS number,
        if(issued_on SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND issued_on NOT LIKE '%0000',
           try_strptime(issued_on, '%d/%m/%Y')::DATE, NULL) AS issued_on
    FROM messages LEFT JOIN insurer_forms USING (insurer)
)
SELECT topic_partition, log_offset, issued_on,
    CASE WHEN day IS NOT NULL THEN 'existing'
         WHEN arrivals.name IS NOT NULL AND issued_on IS NOT NULL
            AND regexp_matches(arrivals.number, '[1-9]') THEN 'new'
         ELSE 'unmatchable' END AS status,
    first_day AS first_issued_on, day AS previous_issued_on, premium AS previous_premium
FROM arrivals ASOF LEFT JOIN history
    ON arrivals.name = history.name AND arrivals.number = history.number AND issued_on > day
