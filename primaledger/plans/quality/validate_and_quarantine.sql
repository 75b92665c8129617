SELECT row_no, reasons = '' AS accepted, reasons
FROM (
    SELECT row_no,
        coalesce(string_agg('bad_' || column_name, ',' ORDER BY list_position(
            ['income_id', 'registered_on', 'issued_on', 'net_premium', 'expenses', 'amount'],
            column_name)) FILTER (unreadable AND (filled OR column_name = 'income_id')), '')
            AS reasons
    FROM delivery_cells
    GROUP BY row_no
)
