SELECT 'run_laps' AS table_name, column_name, cell
FROM run_laps UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (athlete_id, activity_id, synced_at))))
UNION ALL SELECT 'km_splits', column_name, cell
FROM km_splits UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (athlete_id, activity_id, synced_at))))
UNION ALL SELECT 'mile_splits', column_name, cell
FROM mile_splits
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (athlete_id, activity_id, synced_at))))
UNION ALL SELECT 'sensor_samples', column_name, cell
FROM sensor_samples
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (athlete_id, activity_id, synced_at))))
UNION ALL SELECT 'nutrition_dailies', column_name, cell
FROM nutrition_dailies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (athlete_id, synced_at))))
