WITH dates AS (
    SELECT athlete_id, run_date AS d, true AS is_run FROM stage_activities
    UNION ALL SELECT athlete_id, log_date, false FROM stage_dailies
)
SELECT athlete_id, min(d) AS date_min, max(d) AS date_max,
    max(d) FILTER (is_run) AS latest_run, max(d) FILTER (NOT is_run) AS latest_log
FROM dates
GROUP BY ALL
