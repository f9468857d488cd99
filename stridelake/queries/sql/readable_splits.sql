WITH stacked AS (
    SELECT *, 'km' AS split_unit, km AS place, 1000::DOUBLE AS unit_m FROM km_splits
    UNION ALL BY NAME
    SELECT *, 'mi' AS split_unit, mile AS place, 1609.344::DOUBLE AS unit_m FROM mile_splits
), typed AS (
    SELECT athlete_id, activity_id, split_unit, unit_m, synced_at,
        TRY_CAST(round($number(place)) AS INT) AS split_number,
        $number(distance_m) AS distance_m,
        $number(elapsed_time_s) AS elapsed_time_s,
        $pace(pace) AS sheet_pace,
        $pace(grade_adj_pace) AS grade_adj_pace_s_per_unit,
        $number(avg_hr) AS avg_hr,
        $number(avg_grade_pct) AS avg_grade_pct,
        $number(elev_gain_m) AS elev_gain_m,
        $number(elev_loss_m) AS elev_loss_m
    FROM stacked
)
SELECT *, CASE WHEN distance_m <> 0 THEN elapsed_time_s / distance_m * unit_m END AS pace_s_per_unit
FROM typed
WHERE activity_id IS NOT NULL AND split_number IS NOT NULL
