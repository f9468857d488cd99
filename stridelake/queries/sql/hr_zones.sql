SELECT activity_id, elapsed_s, heart_rate_bpm, w AS sample_s,
    CASE WHEN heart_rate_bpm IS NOT NULL
        THEN 1 + len([bound FOR bound IN [114, 133, 152, 171] IF bound <= heart_rate_bpm])::INT END AS hr_zone
FROM weighted_samples
