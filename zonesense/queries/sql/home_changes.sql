WITH halves AS (
    SELECT subscriber_id, call_time >= '20240219000000' AS later, tower_id
    FROM identified_calls
    WHERE at_night
    GROUP BY subscriber_id, later, tower_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY subscriber_id, later ORDER BY count(DISTINCT call_date_yyyymmdd) DESC, tower_id NULLS LAST)
), moves AS (
    SELECT max(tower_id) FILTER (NOT later) AS from_tower_id, max(tower_id) FILTER (later) AS to_tower_id
    FROM halves
    WHERE tower_id IS NOT NULL
    GROUP BY subscriber_id
)
SELECT from_tower_id,
       to_tower_id,
       count(*) AS subscriber_count,
       max(2 * 6378.137 * asin(sqrt(
           pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
FROM moves
LEFT JOIN tower_positions a ON a.tower_id = from_tower_id
LEFT JOIN tower_positions b ON b.tower_id = to_tower_id
GROUP BY ALL
