SELECT * EXCLUDE (runs, run_km, long_run_km, avg_pace_s_per_km) FROM weekly_summary WHERE days_logged > 0
