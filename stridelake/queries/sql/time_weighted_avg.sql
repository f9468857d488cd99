SELECT activity_id, weighted_avg(heart_rate_bpm, w) AS heart_rate_bpm, weighted_avg(speed_m_s, w) AS speed_m_s,
    weighted_avg(altitude_m, w) AS altitude_m
FROM weighted_samples
GROUP BY ALL
