-- Steps from each term's first charge to that of the next.
WITH RECURSIVE known AS (
    SELECT * FROM premiums WHERE has_policy AND issued_on <= '2024-12-31'
),
charges AS (
    SELECT insurer, policy_no, issued_on, advisor, client, net_premium,
        dense_rank() OVER (PARTITION BY insurer, policy_no ORDER BY issued_on) AS turn
    FROM known WHERE net_premium > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY insurer, policy_no, issued_on
        ORDER BY net_premium DESC, advisor DESC NULLS LAST, client DESC NULLS LAST)
),
linked AS (
    SELECT *, (
        SELECT min(later.turn) FROM charges AS later
        WHERE later.insurer = own.insurer AND later.policy_no = own.policy_no
            AND later.turn > own.turn
            AND (later.issued_on - own.issued_on >= 280 OR later.net_premium > own.net_premium)
    ) AS next_turn
    FROM charges AS own
),
terms AS (
    SELECT * FROM linked WHERE turn = 1
    UNION ALL
    SELECT linked.* FROM terms JOIN linked ON linked.turn = terms.next_turn
        AND linked.insurer = terms.insurer AND linked.policy_no = terms.policy_no
)
SELECT insurer, policy_no, (issued_on + INTERVAL 1 YEAR)::DATE AS due_on, advisor, client,
    net_premium
FROM terms
WHERE next_turn IS NULL AND due_on BETWEEN '2025-01-01' AND '2025-03-01' AND 0.005 <= (
    SELECT sum(known.net_premium::DECIMAL(24, 4)) FROM known
    WHERE known.insurer = terms.insurer AND known.policy_no = terms.policy_no
        AND known.issued_on >= terms.issued_on
)
