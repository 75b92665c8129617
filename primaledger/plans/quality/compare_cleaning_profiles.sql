SELECT 'basic' AS profile, count(*) AS n, count(registered_day) AS n_dated,
    count(nullif(amount_number, 0)) AS n_amounts,
    sum(nullif(amount_number, 0)) AS total, avg(nullif(amount_number, 0)) AS mean,
    count(DISTINCT regexp_replace(
        nullif(client, ''), 'Ãƒâ€˜|Ã\x83â\x80\x98|Ã\x83Æ\x92Ã¢â\x82¬Ë\x9C', 'Ñ', 'g')) AS n_clients,
    count(DISTINCT nullif(insurer, '')) AS n_insurers,
    count(DISTINCT if(contains(payment_method, 'CREDITO'),
                      'TARJETA_CREDITO', nullif(payment_method, ''))) AS n_methods
FROM delivery
UNION ALL
SELECT 'enriched', count(*), count(registered_padded),
    count(amount_rounded), round(sum(amount_rounded), 2), avg(amount_rounded),
    count(DISTINCT regexp_replace(nullif(client, ''), '[^[:ascii:]ñÑáéíóúÁÉÍÓÚ]', '', 'g')),
    count(DISTINCT regexp_replace(nullif(insurer, ''), '[^[:ascii:]ñÑáéíóúÁÉÍÓÚ]', '', 'g')),
    count(DISTINCT coalesce(nullif(payment_method, ''), 'NO_ESPECIFICADO'))
FROM delivery
UNION ALL
SELECT 'wire', count(*), NULL,
    count(*), sum(coalesce(amount_number, 0)), avg(coalesce(amount_number, 0)),
    count(DISTINCT coalesce(client, '')),
    count(DISTINCT coalesce(insurer, '')),
    count(DISTINCT coalesce(payment_method, ''))
FROM delivery
