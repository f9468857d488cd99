SELECT d.athlete_id, log_date, day_type, runs, if(runs = 0, 'run_missing', 'run_unplanned') AS problem
FROM stage_dailies d JOIN training_load_daily l ON l.athlete_id = d.athlete_id AND date_day = log_date
WHERE if(runs = 0, day_type IN ('Run Only', 'Lift + Run'), day_type IN ('Rest', 'Lift Only'))
