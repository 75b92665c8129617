WITH
-- The ledger with every reading of its dates, names and amount side by side.
-- Money goes through its text form, so that it is rounded by its shortest decimal form.
ledger_readings AS NOT MATERIALIZED (
    SELECT *,
        if(registered_on SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND registered_on NOT LIKE '%0000',
           try_strptime(registered_on, '%d/%m/%Y')::DATE, NULL) AS registered_day,
        if(issued_on SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND issued_on NOT LIKE '%0000',
           try_strptime(issued_on, '%d/%m/%Y')::DATE, NULL) AS issued_day,
        if(length(registered_on) = 10, registered_day, NULL) AS registered_padded,
        if(length(issued_on) = 10, issued_day, NULL) AS issued_padded,
        regexp_replace(client, 'Ãƒâ€˜|Ã\x83â\x80\x98|Ã\x83Æ\x92Ã¢â\x82¬Ë\x9C', 'Ñ', 'g')
            AS client_repaired,
        regexp_replace(client, '[^[:ascii:]ñÑáéíóúÁÉÍÓÚ]', '', 'g') AS client_stripped,
        regexp_replace(insurer, '[^[:ascii:]ñÑáéíóúÁÉÍÓÚ]', '', 'g') AS insurer_stripped,
        if(NOT isnan(net_premium), net_premium, 0) AS premium_filled,
        if(NOT isnan(expenses), expenses, 0) AS expenses_filled,
        nullif(coalesce(try_cast(amount::VARCHAR AS DECIMAL(18, 2))::DOUBLE, amount), 0)
            AS amount_rounded
    FROM policy_income
),
basic AS NOT MATERIALIZED (
    SELECT income_id, registered_day AS registered_on, insurer, policy_no, issued_day AS issued_on,
        advisor, client_repaired AS client, premium_filled AS net_premium,
        expenses_filled AS expenses, nullif(amount, 0) AS amount,
        if(contains(payment_method, 'CREDITO'), 'TARJETA_CREDITO', payment_method)
            AS payment_method,
        left(registered_day::VARCHAR, 7) AS year_month
    FROM ledger_readings
),
enriched AS NOT MATERIALIZED (
    SELECT income_id, registered_padded AS registered_on, insurer_stripped AS insurer, policy_no,
        issued_padded AS issued_on, advisor, client_stripped AS client,
        premium_filled AS net_premium, expenses_filled AS expenses, amount_rounded AS amount,
        coalesce(payment_method, 'NO_ESPECIFICADO') AS payment_method,
        (registered_padded - issued_padded)::INTEGER AS days_to_register,
        quarter(registered_padded)::INTEGER AS quarter,
        year(registered_padded)::INTEGER AS year,
        month(registered_padded)::INTEGER AS month
    FROM ledger_readings
),
-- Every way in which a date is written, with the day that a person would read in it.
lenient_days AS NOT MATERIALIZED (
    SELECT cell,
        regexp_extract(cell, '^ *([\d/-]+)( \d\d?:\d\d(:\d\d)?)? *$', 1) AS bare,
        CASE WHEN contains(bare, '0000') THEN NULL
             WHEN bare SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(bare, '%Y-%m-%d')
             WHEN bare SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(bare, '%d/%m/%Y')
             WHEN bare SIMILAR TO '\d\d?/\d\d?/\d\d'
             THEN try_strptime(bare[:-3] || '20' || bare[-2:], '%d/%m/%Y')
        END::DATE AS day
    FROM (
        SELECT unnest([registered_on, issued_on]) AS cell FROM policy_income
        UNION
        SELECT unnest([registered_on, issued_on]) FROM income_text
    )
),
-- Each spelling of an insurer, with its rows in the ledger, its tidied form and its bare name.
insurer_forms AS NOT MATERIALIZED (
    SELECT insurer, count_if(in_ledger) AS n,
        list_reduce(string_split('ÁÉÍÓÚÜÑÇáéíóúüñç', ''),
            lambda text, letter: replace(text, 'Ã' || chr(unicode(letter) - 64), letter),
            insurer) AS decoded,
        trim(upper(regexp_replace(decoded, 'Â?®', '', 'g'))) AS tidied,
        strip_accents(tidied) AS name
    FROM (
        SELECT insurer, true AS in_ledger FROM policy_income
        UNION ALL
        SELECT try(decode(payload) ->> 'Nombre_Aseguradora'), false FROM income_messages
    )
    WHERE regexp_matches(insurer, '[A-Za-z0-9]')
    GROUP BY insurer
),
standard_insurers AS NOT MATERIALIZED (
    SELECT insurer, first(tidied) OVER (PARTITION BY name ORDER BY uses DESC, tidied) AS standard
    FROM (SELECT *, sum(n) OVER (PARTITION BY tidied) AS uses FROM insurer_forms)
),
-- The ledger's premiums without repeats, with their day of issue read leniently.
premiums AS NOT MATERIALIZED (
    SELECT income_id, standard AS insurer, ltrim(policy_no, '0') AS policy_no,
        if(year(day) BETWEEN 1970 AND 2099, day, NULL) AS issued_on, advisor,
        client_stripped AS client, net_premium,
        standard IS NOT NULL AND regexp_matches(policy_no, '[1-9]') AS has_policy
    FROM (SELECT DISTINCT * FROM ledger_readings)
    LEFT JOIN lenient_days ON cell = issued_on LEFT JOIN standard_insurers USING (insurer)
    WHERE isfinite(net_premium) AND net_premium <> 0
),
-- The delivery with one row per cell, and what that cell is as an integer, a day and a number.
delivery_cells AS NOT MATERIALIZED (
    SELECT row_no, column_name, cell,
        coalesce(trim(cell, ' ') <> '', false) AS filled,
        if(cell SIMILAR TO '[+-]?\d+', try_cast(cell AS BIGINT), NULL) AS as_integer,
        if(cell SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND cell NOT LIKE '%0000',
           try_strptime(cell, '%d/%m/%Y')::DATE, NULL) AS as_day,
        if(cell SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *',
           try_cast(cell AS DOUBLE), NULL) AS as_number,
        CASE WHEN column_name = 'income_id' THEN as_integer IS NULL
             WHEN column_name IN ('registered_on', 'issued_on') THEN as_day IS NULL
             WHEN column_name IN ('net_premium', 'expenses', 'amount') THEN as_number IS NULL
             ELSE false END AS unreadable
    FROM income_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
delivery AS NOT MATERIALIZED (
    SELECT *,
        if(length(registered_on) = 10, registered_day, NULL) AS registered_padded,
        nullif(coalesce(try_cast(amount_number::VARCHAR AS DECIMAL(18, 2))::DOUBLE,
                        amount_number), 0) AS amount_rounded
    FROM income_text JOIN (
        SELECT row_no,
            max(as_day) FILTER (column_name = 'registered_on') AS registered_day,
            max(as_number) FILTER (column_name = 'amount') AS amount_number
        FROM delivery_cells GROUP BY row_no
    ) USING (row_no)
),
-- The topic, decoded.
message_objects AS NOT MATERIALIZED (
    SELECT *, if(try(json_type(decode(payload))) = 'OBJECT', try(decode(payload)), NULL) AS body
    FROM income_messages
),
messages AS NOT MATERIALIZED (
    SELECT topic_partition, log_offset, arrived_at, payload,
        body IS NOT NULL AS readable,
        (body ->> 'timestamp') AS ingested_at,
        (body ->> 'ID_Ingreso') AS income_id,
        (body ->> 'Fecha_Registro') AS registered_on,
        (body ->> 'Nombre_Aseguradora') AS insurer,
        (body ->> 'Numero_Poliza') AS policy_no,
        (body ->> 'Fecha_Expedicion_Poliza') AS issued_on,
        (body ->> 'Nombre_Asesor_Comercial') AS advisor,
        (body ->> 'Nombre_Cliente') AS client,
        try_cast((body -> 'Valor_Prima_Neta')::VARCHAR || '' AS DOUBLE) AS net_premium,
        try_cast((body -> 'Valor_Gastos')::VARCHAR || '' AS DOUBLE) AS expenses,
        try_cast((body -> 'Monto_Poliza')::VARCHAR || '' AS DOUBLE) AS amount,
        (body ->> 'Metodo_Pago') AS payment_method,
        try_cast(amount::VARCHAR AS DECIMAL(30, 10)) AS exact_amount,
        if(income_id SIMILAR TO '[+-]?\d+', try_cast(income_id AS BIGINT), NULL) AS numeric_id,
        if(ingested_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?',
           try_cast(ingested_at AS TIMESTAMP), NULL) AS sent_at,
        date_trunc('hour', arrived_at) AS hour_start
    FROM message_objects
),
latest_messages AS NOT MATERIALIZED (
    SELECT * FROM messages WHERE numeric_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY numeric_id
        ORDER BY sent_at DESC NULLS LAST, topic_partition DESC, log_offset DESC) = 1
)
