SELECT *, (registered_on - issued_on)::INTEGER AS days_to_register,
    quarter(registered_on)::INTEGER AS quarter
FROM (
    SELECT topic_partition, log_offset, numeric_id AS income_id,
        if(registered_on SIMILAR TO '\d\d/\d\d/\d{4}' AND registered_on NOT LIKE '%0000',
           try_strptime(registered_on, '%d/%m/%Y')::DATE, NULL) AS registered_on,
        regexp_replace(nullif(insurer, ''), '[^[:ascii:]ñÑáéíóúÁÉÍÓÚ]', '', 'g') AS insurer,
        nullif(policy_no, '') AS policy_no,
        if(issued_on SIMILAR TO '\d\d/\d\d/\d{4}' AND issued_on NOT LIKE '%0000',
           try_strptime(issued_on, '%d/%m/%Y')::DATE, NULL) AS issued_on,
        nullif(advisor, '') AS advisor,
        regexp_replace(nullif(client, ''), '[^[:ascii:]ñÑáéíóúÁÉÍÓÚ]', '', 'g') AS client,
        coalesce(net_premium, 0) AS net_premium, coalesce(expenses, 0) AS expenses,
        nullif(round(exact_amount, 2), 0)::DOUBLE AS amount,
        coalesce(nullif(payment_method, ''), 'NO_ESPECIFICADO') AS payment_method
    FROM messages
    WHERE readable
)
