SELECT athlete_id, activity_id, r.distance_m AS reported_distance_m, s.distance_m AS sampled_distance_m,
    r.elapsed_time_s AS reported_elapsed_s, s.elapsed_time_s AS sampled_elapsed_s,
    CASE
        WHEN round(50 * abs(s.distance_m - r.distance_m) - r.distance_m, 7) <= 0 THEN 'match'
        WHEN s.distance_m < r.distance_m THEN 'samples_short'
        WHEN s.distance_m >= r.distance_m THEN 'samples_long'
        ELSE 'unknown'
    END AS verdict
FROM stage_activities r JOIN session_totals s USING (activity_id)
