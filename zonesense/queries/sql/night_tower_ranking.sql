SELECT *,
       row_number() OVER (PARTITION BY subscriber_id ORDER BY tower_days DESC, tower_id NULLS LAST)::INT AS tower_rank
FROM (
    SELECT subscriber_id, tower_id, count(DISTINCT call_date_yyyymmdd) AS tower_days
    FROM identified_calls
    WHERE at_night
    GROUP BY ALL
)
