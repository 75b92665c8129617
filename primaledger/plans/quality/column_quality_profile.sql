SELECT column_name,
    count(row_no) FILTER (cell IS NULL) AS n_null,
    count(cell) FILTER (NOT filled) AS n_blank,
    count(*) FILTER (filled AND unreadable) AS n_invalid,
    count(*) FILTER (regexp_matches(cell, '[^[:ascii:]]')) AS n_non_ascii,
    count(DISTINCT cell) AS n_distinct,
    max(length(cell))::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE income_text) WHERE column_name <> 'row_no')
LEFT JOIN delivery_cells USING (column_name)
GROUP BY column_name
