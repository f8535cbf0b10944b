SELECT * REPLACE (
    left(regexp_replace(coalesce(description, 'UNKNOWN'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 255)
        AS description,
    regexp_replace(distributor_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS distributor_id
)
FROM (
    SELECT DISTINCT *
    FROM raw_lines
    WHERE distributor_id IS NOT NULL AND coalesce(invoice_no, '') NOT LIKE 'C%'
      AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
)
