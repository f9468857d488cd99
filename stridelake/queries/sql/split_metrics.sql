WITH whole AS (
    SELECT activity_id, split_number, pace_s_per_unit AS p
    FROM stage_splits WHERE split_unit = 'km' AND distance_m >= 990
), sizes AS (
    SELECT activity_id, count(*) AS n FROM whole GROUP BY ALL
)
SELECT activity_id, n AS full_km_splits,
    min(p) AS fastest_km_pace_s, max(p) AS slowest_km_pace_s, sqrt(var_samp(p)) AS km_pace_stddev_s,
    avg(p) FILTER (2::BIGINT * split_number <= n) AS first_half_pace_s_per_km,
    avg(p) FILTER (2::BIGINT * split_number > n) AS second_half_pace_s_per_km,
    round(first_half_pace_s_per_km - second_half_pace_s_per_km, 9) > 0 AS is_negative_split
FROM whole JOIN sizes USING (activity_id)
GROUP BY activity_id, n
