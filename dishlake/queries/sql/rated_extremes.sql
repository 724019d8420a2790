WITH rated AS (
    SELECT restaurant_id, restaurant_name, platform_name AS platform,
           count(*) AS review_count,
           sum(rating_value * 100)::BIGINT / (100 * count(*)) AS avg_rating
    FROM ratings
    JOIN restaurants r USING (restaurant_id)
    JOIN platforms p ON p.platform_id = r.platform_id
    GROUP BY ALL
    HAVING count(*) >= 3
), ranked AS (
    SELECT *, row_number() OVER best_first AS standing, count(*) OVER () AS total
    FROM rated
    WINDOW best_first AS (ORDER BY avg_rating DESC, review_count DESC, platform, restaurant_name)
), lists AS (
    SELECT 'top' AS list_name, standing AS place, * FROM ranked
    UNION ALL SELECT 'bottom_of_top20', least(total, 20) + 1 - standing, * FROM ranked
    UNION ALL SELECT 'bottom', total + 1 - standing, * FROM ranked
)
SELECT * EXCLUDE (standing, total) REPLACE (place::INT AS place)
FROM lists
WHERE place BETWEEN 1 AND 3
