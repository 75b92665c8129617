WITH booked AS (
    SELECT income_id, count(*) AS n, list_sort(list(DISTINCT coalesce(amount, 0))) AS amounts
    FROM policy_income WHERE income_id IS NOT NULL GROUP BY income_id
),
sent AS (
    SELECT numeric_id AS income_id, count(*) AS n,
        list_sort(list(DISTINCT coalesce(amount, 0))) AS amounts
    FROM messages WHERE numeric_id IS NOT NULL GROUP BY numeric_id
)
SELECT income_id, coalesce(booked.n, 0) AS n_ledger, coalesce(sent.n, 0) AS n_messages,
    CASE WHEN sent.n IS NULL THEN 'ledger_only'
         WHEN booked.n IS NULL THEN 'stream_only'
         WHEN booked.amounts = sent.amounts THEN 'matched'
         ELSE 'amount_differs' END AS status
FROM booked FULL JOIN sent USING (income_id)
