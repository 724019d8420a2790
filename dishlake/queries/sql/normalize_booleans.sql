WITH cells AS (
    SELECT row_seq,
           coalesce(regexp_replace(COLUMNS(* EXCLUDE (row_seq, exported_at)),
                    '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'), '')
    FROM raw_platform1_orders
)
SELECT row_seq, lower(completed) IN ('on', 'true', '1') AS is_on, completed = '1' AS is_marked
FROM cells
