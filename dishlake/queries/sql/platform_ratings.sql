WITH rated AS (
    SELECT platform_name AS platform,
           count(*) AS review_count,
           sum(rating_value * 100)::BIGINT / (100 * count(*)) AS avg_rating
    FROM ratings
    JOIN restaurants r USING (restaurant_id)
    JOIN platforms p ON p.platform_id = r.platform_id
    GROUP BY ALL
)
SELECT platform, (row_number() OVER (ORDER BY avg_rating DESC, platform))::INT AS place,
       review_count, avg_rating
FROM rated
