WITH sets AS (
    SELECT activity_id, rep_distance_m, count(*) AS n, sum((rep_time_s * 10)::BIGINT) AS tenths, min(rep_time_s) AS best
    FROM detect_reps GROUP BY ALL
)
SELECT athlete_id, activity_id, run_date, rep_number, start_elapsed_s, start_distance_m, rep_time_s,
    rep_distance_m, nominal_distance_m, gps_distance_m, pace_s_per_km, pace_s_per_mi,
    round(((rep_time_s * 10)::BIGINT * n - tenths) / n) / 10 AS rep_time_vs_avg_s,
    rep_time_s = best AS is_fastest_rep, avg_hr, max_hr, recovery_time_s, recovery_distance_m
FROM detect_reps
NATURAL JOIN sets
NATURAL JOIN (SELECT athlete_id, activity_id, run_date FROM valid_runs)
