WITH days AS (
    SELECT *, date_day - rank() OVER (PARTITION BY athlete_id ORDER BY date_day)::INT AS stretch
    FROM training_load_daily JOIN dataset_bounds USING (athlete_id)
    WHERE round(acute_chronic_ratio, 12) > 1.3
)
SELECT athlete_id, min(date_day) AS start_date, max(date_day) AS end_date, count(*) AS day_count,
    max(acute_chronic_ratio) AS peak_ratio, sum(run_km) AS run_km, end_date = latest_run AS is_ongoing
FROM days
GROUP BY athlete_id, latest_run, stretch
