WITH rated AS (
    SELECT restaurant_id, restaurant_name, platform_name AS platform,
           count(*) AS review_count,
           sum(rating_value * 100)::BIGINT / (100 * count(*)) AS avg_rating
    FROM ratings
    JOIN restaurants r USING (restaurant_id)
    JOIN platforms p ON p.platform_id = r.platform_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT restaurant_id, (row_number() OVER best_first)::INT AS place, * EXCLUDE (restaurant_id)
FROM rated
WINDOW best_first AS (ORDER BY avg_rating DESC, review_count DESC, platform, restaurant_name)
QUALIFY place <= 20
