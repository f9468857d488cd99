WITH high AS (
    SELECT activity_id, elapsed_s::BIGINT AS t, heart_rate_bpm AS hr FROM stage_samples WHERE hr BETWEEN 171 AND 220
), openers AS (
    SELECT activity_id, t, t::INT AS start_s
    FROM high ANTI JOIN (SELECT activity_id, unnest(range(t + 1, t + 9)) AS t FROM high) USING (activity_id, t)
)
SELECT activity_id, start_s, max(t)::INT AS end_s, count(*) AS samples, avg(hr) AS avg_hr, max(hr) AS max_hr
FROM high ASOF JOIN openers USING (activity_id, t)
GROUP BY ALL
HAVING max(t) - min(t) >= 30
