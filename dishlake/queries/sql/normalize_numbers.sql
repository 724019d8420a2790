SELECT row_seq,
       TRY_CAST(regexp_extract(
           regexp_replace(COLUMNS('order_value|discount_amount|basket_size'), '[^0-9.-]', '', 'g'),
           '^-?[0-9]*\.?[0-9]*'
       ) AS DOUBLE)
FROM raw_platform3_orders
