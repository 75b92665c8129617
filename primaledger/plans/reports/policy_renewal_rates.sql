WITH issues AS (
    SELECT DISTINCT insurer, policy_no, year(issued_on)::INTEGER AS year
    FROM enriched
    WHERE insurer IS NOT NULL AND regexp_matches(policy_no, '[1-9]') AND issued_on IS NOT NULL
)
SELECT issues.insurer, issues.year, count(*) AS n_policies, count(renewals.year) AS n_renewed,
    n_renewed / n_policies AS renewal_rate
FROM issues
LEFT JOIN issues renewals
    ON renewals.insurer = issues.insurer AND renewals.policy_no = issues.policy_no
    AND renewals.year = issues.year + 1
GROUP BY issues.insurer, issues.year
