SELECT athlete_id, rank() OVER (PARTITION BY athlete_id ORDER BY date_day)::INT AS seq, date_day, run_km, acute_7d_km,
    if(acute_chronic_ratio IS NULL, NULL, 0.25 * chronic_28d_km) AS chronic_weekly_km, acute_chronic_ratio
FROM training_load_daily
