WITH moving AS (
    SELECT activity_id, list(smooth_speed) FILTER (round(smooth_speed, 9) > 1) AS speeds
    FROM smoothed_speed GROUP BY ALL
)
SELECT activity_id, coalesce(len(speeds), 0) AS moving_samples,
    list_aggregate(speeds, 'quantile_cont', 0.25) AS easy_speed,
    list_aggregate(speeds, 'quantile_cont', 0.9) AS fast_speed,
    0.5 * (easy_speed + fast_speed) AS threshold_speed,
    coalesce(round(fast_speed / easy_speed, 9) >= 1.25, false) AS has_contrast
FROM moving
