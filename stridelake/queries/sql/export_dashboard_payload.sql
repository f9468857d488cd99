WITH amounts (athlete_id, section_name, amount) AS (
    SELECT athlete_id, 'meta', 0::DOUBLE FROM dataset_bounds
    UNION ALL SELECT athlete_id, 'health', total FROM build_health
    UNION ALL SELECT athlete_id, 'load', run_km FROM load_feed
    UNION ALL SELECT athlete_id, 'nutrition', calories FROM nutrition_feed
    UNION ALL SELECT athlete_id, 'runs', distance_m FROM run_feed
    UNION ALL SELECT athlete_id, 'splits', unnest(splits).distance_m FROM run_detail_feed
    UNION ALL SELECT athlete_id, 'reps', unnest(reps).rep_distance_m FROM run_detail_feed
    UNION ALL SELECT athlete_id, 'profile', unnest(profile).distance_m FROM run_detail_feed
    UNION ALL SELECT athlete_id, 'streams', unnest(speed_cm_s) FROM delta_encoded_samples
), expected AS (
    SELECT athlete_id,
        unnest(['meta', 'health', 'load', 'nutrition', 'runs', 'splits', 'reps', 'profile', 'streams']) AS section_name
    FROM dataset_bounds
)
SELECT athlete_id, expected.section_name, count(amounts.section_name) AS entries,
    ifnull(sum(round(amount, 4)), 0) AS control_total
FROM expected NATURAL LEFT JOIN amounts
GROUP BY ALL
