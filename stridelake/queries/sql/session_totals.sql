WITH heights AS (
    SELECT * FROM stage_samples WHERE altitude_m IS NOT NULL
), climbs AS (
    SELECT a.activity_id, sum(b.altitude_m - a.altitude_m) AS gain
    FROM heights a ASOF JOIN heights b ON a.activity_id = b.activity_id AND a.elapsed_s < b.elapsed_s
    WHERE b.altitude_m > a.altitude_m
    GROUP BY ALL
)
SELECT activity_id,
    any_value(distance_m ORDER BY elapsed_s DESC) AS distance_m,
    max(elapsed_s) AS elapsed_time_s,
    sum(if(speed_m_s > 0.5, w, 0))::BIGINT AS moving_time_s,
    round(avg(heart_rate_bpm), 1) AS avg_hr,
    max(heart_rate_bpm) AS max_hr,
    round(ifnull(max(gain), 0), 1) AS elev_gain_m
FROM weighted_samples LEFT JOIN climbs USING (activity_id)
GROUP BY ALL
