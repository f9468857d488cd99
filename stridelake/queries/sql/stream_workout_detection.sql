WITH sessions AS (
    SELECT activity_id, list(rep_distance_m::BIGINT ORDER BY rep_number) AS ms, sum(rep_time_s) AS total_rep_time_s
    FROM detect_reps GROUP BY ALL
)
SELECT activity_id, len(ms)::INT AS workout_rep_count,
    array_to_string(list_transform(
        list_filter(ms, lambda m, i: list_position(ms, m) = i),
        lambda m: format('{} x {} m', len(list_filter(ms, lambda other: other = m)), m)), ' + ') AS workout_label,
    total_rep_time_s
FROM sessions
