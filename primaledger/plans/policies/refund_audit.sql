SELECT income_id, insurer, policy_no, issued_on, -net_premium AS refund, last_charged_on, charged,
    CASE WHEN has_policy IS NOT TRUE OR issued_on IS NULL THEN 'untraceable'
         WHEN last_charged_on IS NULL THEN 'never_charged'
         WHEN charged IS NULL THEN 'expired'
         WHEN refund::VARCHAR::DECIMAL(18, 2) > charged::DECIMAL(20, 4)::DECIMAL(18, 2)
         THEN 'excessive'
         ELSE 'ok' END AS status
FROM (SELECT * FROM premiums WHERE net_premium < 0) AS refunded, LATERAL (
    SELECT max(earlier.issued_on) AS last_charged_on,
        fsum(if(refunded.issued_on - earlier.issued_on <= 365, earlier.net_premium, NULL))
            AS charged
    FROM premiums AS earlier
    WHERE earlier.has_policy AND earlier.net_premium > 0
        AND earlier.insurer = refunded.insurer AND earlier.policy_no = refunded.policy_no
        AND earlier.issued_on <= refunded.issued_on
)
