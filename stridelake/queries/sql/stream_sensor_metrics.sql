SELECT activity_id,
    count(*) AS sample_count,
    sum(w)::BIGINT AS stream_duration_s,
    sum(if(speed_m_s > 0.5, w, 0))::BIGINT AS stream_moving_s,
    sum(if(hr IS NULL, 0, w)) / sum(w) AS hr_coverage_pct,
    weighted_avg(hr, w) AS avg_hr_time_weighted,
    sum(if(hr < 114, w, 0))::BIGINT AS hr_zone_1_s,
    sum(if(hr >= 114 AND hr < 133, w, 0))::BIGINT AS hr_zone_2_s,
    sum(if(hr >= 133 AND hr < 152, w, 0))::BIGINT AS hr_zone_3_s,
    sum(if(hr >= 152 AND hr < 171, w, 0))::BIGINT AS hr_zone_4_s,
    sum(if(hr >= 171, w, 0))::BIGINT AS hr_zone_5_s
FROM (SELECT *, heart_rate_bpm AS hr FROM weighted_samples)
GROUP BY ALL
