WITH split_lists AS (
    SELECT athlete_id, activity_id,
        list(struct_pack(split_unit, distance_m, elapsed_time_s, grade_adj_pace_s_per_unit, avg_hr, elev_gain_m,
            elev_loss_m, is_partial_split) ORDER BY split_unit, split_number) AS splits
    FROM run_split_facts GROUP BY ALL
), rep_lists AS (
    SELECT athlete_id, activity_id,
        list(struct_pack(rep_distance_m, rep_time_s, rep_time_vs_avg_s, avg_hr := round(avg_hr), recovery_time_s,
            recovery_distance_m, is_fastest_rep,
            gps_distance_m := if(nominal_distance_m > 0, round(gps_distance_m), NULL),
            start_elapsed_s, start_distance_m := round(start_distance_m)) ORDER BY rep_number) AS reps
    FROM workout_rep_facts GROUP BY ALL
), route_lists AS (
    SELECT athlete_id, activity_id,
        list(struct_pack(distance_m := round(distance_m),
            pace_s_per_km := round(pace_s_per_km::DECIMAL(38, 9), 1)::DOUBLE,
            altitude_m := round(altitude_m::DECIMAL(38, 9), 1)::DOUBLE,
            avg_hr := round(avg_hr)) ORDER BY segment_index) AS profile
    FROM route_profile GROUP BY ALL
)
SELECT athlete_id, activity_id, ifnull(splits, []) AS splits, ifnull(reps, []) AS reps, ifnull(profile, []) AS profile
FROM split_lists NATURAL FULL JOIN rep_lists NATURAL FULL JOIN route_lists
