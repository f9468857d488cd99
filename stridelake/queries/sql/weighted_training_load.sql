SELECT d.athlete_id, d.date_day, d.run_km,
    sum(past.run_km * 2 / 8 * pow(6 / 8, d.date_day - past.date_day)) AS acute_km,
    sum(past.run_km * 2 / 29 * pow(27 / 29, d.date_day - past.date_day)) AS chronic_km,
    CASE WHEN count(*) > 27 AND chronic_km > 0 THEN acute_km / chronic_km END AS weighted_ratio
FROM training_load_daily d
JOIN training_load_daily past ON past.athlete_id = d.athlete_id AND past.date_day <= d.date_day
GROUP BY d.athlete_id, d.date_day, d.run_km
