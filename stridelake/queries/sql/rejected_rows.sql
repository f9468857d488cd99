WITH cells AS (
    SELECT 'run_laps' AS subject, athlete_id, activity_id, synced_at, run_date AS cell FROM run_laps
    UNION ALL SELECT 'km_splits', athlete_id, activity_id, synced_at, km FROM km_splits
    UNION ALL SELECT 'mile_splits', athlete_id, activity_id, synced_at, mile FROM mile_splits
    UNION ALL SELECT 'sensor_samples', athlete_id, activity_id, synced_at, time_s FROM sensor_samples
    UNION ALL SELECT 'nutrition_dailies', athlete_id, NULL, synced_at, log_date FROM nutrition_dailies
)
SELECT subject, athlete_id, activity_id, synced_at,
    CASE
        WHEN activity_id IS NULL AND subject <> 'nutrition_dailies' THEN 'no_activity_id'
        WHEN subject IN ('run_laps', 'nutrition_dailies') THEN CASE WHEN $date(cell) IS NULL THEN 'bad_date' END
        WHEN TRY_CAST(round($number(cell)) AS INT) IS NULL THEN 'bad_number'
    END AS reason,
    cell
FROM cells
WHERE reason IS NOT NULL
