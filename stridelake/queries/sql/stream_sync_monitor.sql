SELECT *, (latest_log - latest_run)::INT AS lag_days, (lag_days > 7) IS TRUE AS is_stalled
FROM (SELECT athlete_id, max(run_date) AS latest_run FROM readable_laps GROUP BY ALL)
NATURAL FULL JOIN (SELECT athlete_id, max(log_date) AS latest_log FROM readable_dailies GROUP BY ALL)
