WITH offences AS (
    SELECT athlete_id, check_name, subject, 'fail' AS status FROM source_violations
    UNION ALL SELECT athlete_id, 'check_macro_calories', 'all', 'warn' FROM check_macro_calories
    UNION ALL SELECT athlete_id, 'check_sync_freshness', 'all', 'warn' FROM check_sync_freshness
    UNION ALL
    SELECT if(subject LIKE 'training%' OR subject LIKE 'weekly%', id, athlete_id), 'check_mart_ranges', subject, 'fail'
    FROM (SELECT subject, split_part(row_key, '|', 1)::BIGINT AS id FROM check_mart_ranges)
    LEFT JOIN stage_activities ON activity_id = id
), health AS (
    SELECT athlete_id, count(*) FILTER (status = 'warn') AS warned, count(*) FILTER (status = 'fail') AS failed,
        list({check_name: check_name, failures: failures} ORDER BY check_name) FILTER (status = 'warn') AS warnings
    FROM (SELECT *, count(*) AS failures FROM offences GROUP BY ALL)
    GROUP BY ALL
), sessions AS (
    SELECT activity_id, list(rep_distance_m::BIGINT ORDER BY rep_number) AS ms, sum(rep_time_s) AS rep_time_s
    FROM apply_run_overrides GROUP BY ALL
), labelled AS (
    SELECT *, array_to_string(list_transform(
        list_filter(ms, lambda m, i: list_position(ms, m) = i),
        lambda m: format('{} x {} m', len(list_filter(ms, lambda other: other = m)), m)), ' + ') AS label
    FROM sessions
), running AS (
    SELECT athlete_id, count(*) AS runs, sum(rep_time_s) AS rep_time_s,
        list({activity_id: activity_id::VARCHAR, workout_label: label, reps: len(ms)} ORDER BY run_date, activity_id)
            FILTER (ms IS NOT NULL) AS workouts
    FROM stage_activities LEFT JOIN labelled USING (activity_id)
    GROUP BY ALL
)
SELECT athlete_id, (SELECT count(*) FROM run_check_suite) - ifnull(warned + failed, 0) AS passed,
    ifnull(warned, 0) AS warned, ifnull(failed, 0) AS failed, ifnull(warnings, []) AS warnings,
    ifnull(runs, 0) AS runs, ifnull(workouts, []) AS workouts, ifnull(rep_time_s, 0) AS rep_time_s
FROM (SELECT DISTINCT athlete_id FROM athlete_calendar)
LEFT JOIN health USING (athlete_id)
LEFT JOIN running USING (athlete_id)
