SELECT athlete_id, activity_id, run_date, nominal_distance_m, count(*) AS reps,
    avg(rep_time_s) AS avg_rep_time_s, min(rep_time_s) AS best_rep_time_s,
    first(rep_time_s ORDER BY rep_number) AS first_rep_time_s,
    last(rep_time_s ORDER BY rep_number) AS last_rep_time_s,
    lag(activity_id) OVER sessions AS previous_activity_id,
    lag(avg_rep_time_s) OVER sessions AS previous_avg_rep_time_s
FROM workout_rep_facts
WHERE nominal_distance_m IS NOT NULL
GROUP BY athlete_id, activity_id, run_date, nominal_distance_m
WINDOW sessions AS (PARTITION BY athlete_id, nominal_distance_m ORDER BY run_date, activity_id)
