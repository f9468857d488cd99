SELECT activity_id, floor(distance_m / 100)::BIGINT AS segment_index, max(distance_m) AS distance_m,
    max(elapsed_s)::BIGINT AS end_s, avg(altitude_m) AS altitude_m, avg(heart_rate_bpm) AS avg_hr
FROM stage_samples
WHERE distance_m IS NOT NULL
GROUP BY ALL
