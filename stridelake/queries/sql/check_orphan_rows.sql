WITH children AS (
    SELECT if(split_unit = 'km', 'km_splits', 'mile_splits') AS subject, activity_id, athlete_id FROM stage_splits
    UNION ALL SELECT 'sensor_samples', activity_id, athlete_id FROM stage_samples
)
SELECT subject, activity_id, min(athlete_id) AS athlete_id, count(*) AS orphan_rows
FROM children ANTI JOIN stage_activities USING (activity_id)
GROUP BY ALL
