SELECT *, call_count / sum(call_count) OVER (PARTITION BY from_tower_id) AS call_share
FROM (
    SELECT caller.home_tower_id AS from_tower_id,
           callee.home_tower_id AS to_tower_id,
           count(*) AS call_count,
           count(DISTINCT (calls.subscriber_id, other_id)) AS pair_count,
           sum(call_duration)::BIGINT AS total_duration
    FROM identified_calls calls
    JOIN home_tower caller ON caller.subscriber_id = calls.subscriber_id
    JOIN home_tower callee ON callee.subscriber_id = other_id
    WHERE NOT incoming AND calls.subscriber_id <> other_id
    GROUP BY ALL
)
