SELECT r.athlete_id, p.activity_id, p.segment_index, p.distance_m,
    1000 * (p.end_s - ifnull(before.end_s, 0)) / (p.distance_m - ifnull(before.distance_m, 0)) AS pace_s_per_km,
    p.altitude_m, p.avg_hr
FROM distance_buckets p
ASOF LEFT JOIN distance_buckets before ON p.activity_id = before.activity_id AND p.segment_index > before.segment_index
JOIN valid_runs r ON r.activity_id = p.activity_id
WHERE p.distance_m > ifnull(before.distance_m, 0)
