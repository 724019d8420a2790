WITH cells AS (
    SELECT row_seq,
           coalesce(regexp_replace(COLUMNS(* EXCLUDE (row_seq, exported_at)),
                    '^[\t-\r\pZ\x{FEFF}]+|[\t-\r\pZ\x{FEFF}]+$', '', 'g'), '')
    FROM raw_platform1_ratings
)
SELECT row_seq,
       nullif(restaurant, '') AS restaurant,
       nullif(external_id, '') AS external_id,
       nullif(order_ref, '') AS order_ref,
       nullif(review_comment, '') AS review_comment,
       cells.review_comment AS comment_or_empty,
       coalesce(nullif(cells.review_comment, ''), 'unknown') AS comment_or_unknown
FROM cells
