WITH cells AS (
    SELECT row_seq,
           coalesce(regexp_replace(COLUMNS(* EXCLUDE (row_seq, exported_at)),
                    '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'), '')
    FROM raw_platform1_orders
)
SELECT row_seq,
       CASE lower(fulfilment_type) WHEN 'delivery' THEN 'Delivery' WHEN 'pickup' THEN 'Pickup'
            ELSE fulfilment_type END AS enum_value,
       if(lower(fulfilment_type) IN ('delivery', 'collection', 'pickup'),
          upper(fulfilment_type), 'UNKNOWN') AS delivery_type
FROM cells
