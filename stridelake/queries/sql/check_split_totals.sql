SELECT athlete_id, activity_id, distance_m,
    (SELECT sum(s.distance_m) FROM readable_splits s WHERE s.activity_id = r.activity_id AND split_unit = 'km')
        AS split_distance_m
FROM stage_activities r
WHERE round(50 * abs(split_distance_m - distance_m) - distance_m, 7) > 0
