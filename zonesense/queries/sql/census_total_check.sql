WITH categories AS (
    SELECT gnd_id,
           answer[1:3] AS category,
           max(people) FILTER (answer[4:] = '_total') AS total,
           max(people) FILTER (answer[4:] = '_other') AS others_count,
           CASE WHEN bool_and(people IS NOT NULL OR answer[4:] = '_total')
                THEN (sum(people) FILTER (answer[4:] <> '_total'))::BIGINT END AS answer_sum,
           min(people) AS lowest
    FROM census_features UNPIVOT INCLUDE NULLS (people FOR answer IN (COLUMNS(* EXCLUDE (gnd_id))))
    GROUP BY ALL
)
SELECT gnd_id,
       category,
       CASE WHEN total IS NULL OR answer_sum IS NULL THEN 'missing'
            WHEN lowest < 0 THEN 'negative'
            WHEN answer_sum <> total THEN 'mismatch'
            WHEN total = 0 THEN 'empty'
            WHEN others_count = total THEN 'all_other' END AS fault,
       total,
       answer_sum
FROM categories
WHERE fault IS NOT NULL
