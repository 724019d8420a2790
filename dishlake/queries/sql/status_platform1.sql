WITH cells AS (
    SELECT row_seq,
           coalesce(regexp_replace(COLUMNS(* EXCLUDE (row_seq, exported_at)),
                    '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'), '')
    FROM raw_platform1_orders
)
SELECT row_seq,
       CASE lower(order_status) WHEN 'completed' THEN 'COMPLETED'
            WHEN 'canceled' THEN 'REJECTED_CUSTOMER' ELSE 'REJECTED' END AS mapped_status,
       CASE cancelled_by WHEN '' THEN if(completed = '1', 'COMPLETED', 'REJECTED')
            WHEN 'customer' THEN 'CANCELLED_CUSTOMER'
            ELSE 'CANCELLED_RESTAURANT' END AS fallback_status
FROM cells
