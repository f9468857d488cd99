WITH fast AS (
    SELECT activity_id, elapsed_s::BIGINT AS t, heart_rate_bpm AS hr, has_contrast
    FROM smoothed_speed JOIN speed_thresholds USING (activity_id)
    WHERE smooth_speed >= threshold_speed - 1e-9
), openers AS (
    SELECT activity_id, t, rank() OVER (PARTITION BY activity_id ORDER BY t)::INT AS effort_id
    FROM fast ANTI JOIN (SELECT activity_id, unnest(range(t + 1, t + 9)) AS t FROM fast) USING (activity_id, t)
), spans AS (
    SELECT activity_id, effort_id, has_contrast, min(t) AS f, max(t) AS l, avg(hr) AS avg_hr, max(hr) AS max_hr
    FROM fast ASOF JOIN openers USING (activity_id, t)
    GROUP BY ALL
), seconds AS (
    SELECT *, unnest(range(f - 40, l + 41)) AS t FROM spans
)
SELECT activity_id, effort_id, f::INT AS first_fast_s, l::INT AS last_fast_s, avg_hr, max_hr,
    ifnull(avg(v) FILTER (least(t - f, l - t) >= 10), avg(v) FILTER (least(t - f, l - t) >= 0)) AS rep_speed,
    avg(v) FILTER (f - t >= 12) AS before_speed,
    avg(v) FILTER (t - l >= 12) AS after_speed,
    has_contrast
FROM seconds JOIN (SELECT activity_id, elapsed_s AS t, speed_m_s AS v FROM smoothed_speed) USING (activity_id, t)
GROUP BY activity_id, effort_id, f, l, avg_hr, max_hr, has_contrast
