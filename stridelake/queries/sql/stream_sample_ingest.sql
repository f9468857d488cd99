SELECT DISTINCT ON (activity_id, elapsed_s) *
FROM readable_samples
ORDER BY synced_at DESC, athlete_id, distance_m, heart_rate_bpm, altitude_m, speed_m_s
