WITH keyed AS (
    SELECT if(split_unit = 'km', 'km_splits', 'mile_splits') AS subject, activity_id || '|' || split_number AS row_key,
        athlete_id, synced_at
    FROM readable_splits
    UNION ALL SELECT 'sensor_samples', activity_id || '|' || elapsed_s, athlete_id, synced_at FROM readable_samples
    UNION ALL SELECT 'nutrition_dailies', athlete_id || '|' || log_date, athlete_id, synced_at FROM readable_dailies
)
SELECT subject, row_key, min(athlete_id) AS athlete_id, count(*) AS n, count(DISTINCT synced_at) AS syncs
FROM keyed
GROUP BY ALL
HAVING n > 1
