WITH days AS (
    SELECT *, date_min + unnest(range(date_max - date_min + 1))::INT AS d FROM dataset_bounds
)
SELECT athlete_id, d AS date_day, d - (isodow(d) - 1)::INT AS week_start, d - (day(d) - 1)::INT AS month_start,
    strftime(d, '%A') AS day_name, day_name LIKE 'S%' AS is_weekend,
    d <= latest_run AND d >= first_run AS has_run_coverage
FROM days
NATURAL LEFT JOIN (SELECT athlete_id, min(run_date) AS first_run FROM stage_activities GROUP BY ALL)
