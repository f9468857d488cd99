SELECT athlete_id, latest_run, latest_log, (latest_log - latest_run)::INT AS lag_days
FROM dataset_bounds LEFT JOIN athlete_settings USING (athlete_id)
WHERE lag_days > ifnull(freshness_warn_days, 7)
