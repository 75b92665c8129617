SELECT row_no, column_name, cell,
    CASE WHEN column_name = 'income_id'
         THEN if(cell SIMILAR TO ' *(ING-)?\d+ *' AND try_cast(digits AS BIGINT) >= 0, digits, NULL)
         WHEN column_name IN ('registered_on', 'issued_on')
         THEN strftime(day, '%d/%m/%Y')
         WHEN unreadable AND cell SIMILAR TO ' *\$? *[+-]?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)? *'
         THEN replace(regexp_replace(cell, '[$ .]', '', 'g'), ',', '.')
    END AS repaired
FROM (SELECT *, regexp_extract(cell, '\d+') AS digits FROM delivery_cells)
LEFT JOIN lenient_days USING (cell)
WHERE repaired <> cell
