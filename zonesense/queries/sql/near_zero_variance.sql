WITH levels AS (
    SELECT feature, round(model, 8) AS amount, count(*) AS zones
    FROM predictor_values JOIN stratified_split USING (gnd_id)
    WHERE is_train
    GROUP BY ALL
), counts AS (
    SELECT feature,
           list(zones ORDER BY zones DESC) FILTER (amount IS NOT NULL) AS sizes, count(amount) AS kinds, sum(zones) AS n
    FROM levels
    GROUP BY feature
)
SELECT feature,
       coalesce(sizes[1] / sizes[2], 0) AS freq_ratio,
       100 * kinds / n AS pct_unique,
       kinds < 2 OR (freq_ratio > 19 AND pct_unique <= 10) AS dropped
FROM counts
