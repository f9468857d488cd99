WITH kept AS (
    SELECT *, 'detected' AS origin FROM judged_efforts WHERE is_hard AND is_workout
    UNION ALL
    SELECT *, 'forced' FROM judged_efforts
), numbered AS (
    SELECT *, rank() OVER (PARTITION BY origin, activity_id ORDER BY start_s, effort_id)::INT AS n FROM kept
)
SELECT r.origin, r.activity_id, r.n AS rep_number,
    round(r.start_s, 1) AS start_elapsed_s, round(r.start_distance_m, 1) AS start_distance_m,
    round(r.secs, 1) AS rep_time_s, round(r.gps, 1) AS gps_distance_m,
    r.nominal AS nominal_distance_m, round(r.metres) AS rep_distance_m,
    1000 * r.secs / r.metres AS pace_s_per_km, 1609.344 * r.secs / r.metres AS pace_s_per_mi,
    round(r.avg_hr, 1) AS avg_hr, r.max_hr,
    round(r.start_s - before.end_s, 1) AS recovery_time_s,
    round(r.start_distance_m - before.end_distance_m, 1) AS recovery_distance_m
FROM numbered r
LEFT JOIN numbered before ON before.origin = r.origin AND before.activity_id = r.activity_id AND before.n = r.n - 1
