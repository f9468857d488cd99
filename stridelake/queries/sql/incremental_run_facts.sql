WITH syncs AS (
    SELECT activity_id, synced_at FROM run_laps
    UNION ALL SELECT activity_id, synced_at FROM km_splits
    UNION ALL SELECT activity_id, synced_at FROM sensor_samples
)
SELECT * FROM run_facts NATURAL JOIN (SELECT activity_id, max(synced_at) AS last_synced_at FROM syncs GROUP BY ALL)
