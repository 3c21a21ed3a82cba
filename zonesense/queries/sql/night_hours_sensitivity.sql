WITH nights (night_start, night_end) AS (VALUES (1900, 700), (2000, 600), (2100, 500), (2200, 400), (0, 400)),
counted AS (
    SELECT night_start, subscriber_id, tower_id, count(DISTINCT call_date_yyyymmdd) AS dates
    FROM identified_calls JOIN nights ON CASE WHEN night_start > night_end
        THEN call_time_hhmm >= night_start OR call_time_hhmm < night_end
        ELSE call_time_hhmm >= night_start AND call_time_hhmm < night_end END
    GROUP BY ALL
), chosen AS (
    SELECT *, lead(dates) OVER ranking AS next_dates
    FROM counted
    WINDOW ranking AS (PARTITION BY night_start, subscriber_id ORDER BY dates DESC, tower_id NULLS LAST)
    QUALIFY row_number() OVER ranking = 1 AND tower_id IS NOT NULL
)
SELECT night_start,
       night_end,
       count(tower_id) AS with_home,
       count(DISTINCT tower_id) AS home_towers,
       count(*) FILTER (dates = next_dates) AS tied,
       count(*) FILTER (tower_id = home_tower_id) AS same_home,
       count(*) FILTER (tower_id <> home_tower_id) AS other_home
FROM nights LEFT JOIN chosen USING (night_start) LEFT JOIN home_tower USING (subscriber_id)
GROUP BY ALL
