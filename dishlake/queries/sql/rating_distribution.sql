WITH bands AS (
    SELECT least(greatest(floor(rating_value * 2)::INT - 2, 1), 7) AS band,
           count(*) AS rating_count,
           (SELECT count(*) FROM ratings) AS total
    FROM ratings
    GROUP BY band
)
SELECT ['Below 2.0', '2.0-2.4', '2.5-2.9', '3.0-3.4', '3.5-3.9', '4.0-4.4', '4.5-5.0'][band]
           AS rating_range,
       (row_number() OVER (ORDER BY band DESC))::INT AS place,
       rating_count,
       ((2000 * rating_count + total) // nullif(2 * total, 0) * 0.1)::DECIMAL(4, 1) AS share_percent
FROM bands
