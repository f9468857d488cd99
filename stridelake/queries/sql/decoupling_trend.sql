SELECT athlete_id, run_date - (day(run_date) - 1)::INT AS month_start, count(*) AS runs,
    median(aerobic_decoupling_pct) AS median_decoupling,
    avg((aerobic_decoupling_pct < 0.05)::INT) AS good_share,
    lag(median_decoupling) OVER (PARTITION BY athlete_id ORDER BY month_start) AS previous_median
FROM valid_runs JOIN sensor_metrics USING (activity_id)
WHERE aerobic_decoupling_pct IS NOT NULL
GROUP BY athlete_id, month_start
