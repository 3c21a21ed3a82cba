SELECT feature,
       stage,
       count(amount) AS value_count,
       count(*) - count(amount) AS null_count,
       min(amount) AS minimum,
       max(amount) AS maximum,
       avg(amount) AS mean,
       stddev_samp(amount) AS sd,
       CASE WHEN minimum < maximum THEN avg(pow(deviation, 3)) / pow(avg(pow(deviation, 2)), 1.5) END AS skewness
FROM (
    SELECT *, amount - avg(amount) OVER (PARTITION BY feature, stage) AS deviation
    FROM predictor_values UNPIVOT INCLUDE NULLS (amount FOR stage IN (raw, model))
)
GROUP BY feature, stage
