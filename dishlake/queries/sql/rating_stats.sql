SELECT count(*) AS total_ratings,
       avg(rating_value) AS avg_rating,
       min(rating_value) AS min_rating,
       max(rating_value) AS max_rating,
       count(*) FILTER (rating_value >= 4) AS high_ratings,
       count(*) FILTER (rating_value <= 2) AS low_ratings,
       ((2000 * high_ratings + total_ratings) // nullif(2 * total_ratings, 0) * 0.1)::DECIMAL(4, 1)
           AS high_percent,
       ((2000 * low_ratings + total_ratings) // nullif(2 * total_ratings, 0) * 0.1)::DECIMAL(4, 1)
           AS low_percent
FROM ratings
