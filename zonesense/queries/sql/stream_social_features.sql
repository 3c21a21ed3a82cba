SELECT subscriber_id,
       avg(call_count) AS avg_call_count_per_contact,
       avg(total_duration) AS avg_call_duration_per_contact,
       count(other_id) AS contact_count,
       CASE WHEN count(other_id) >= 2
            THEN sum(CASE WHEN duration_share > 0 THEN -duration_share * ln(duration_share) END) / ln(count(other_id))
       END AS social_entropy
FROM contact_edges
GROUP BY subscriber_id
