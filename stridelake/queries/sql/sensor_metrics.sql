WITH ends AS (
    SELECT activity_id, max(elapsed_s) AS end_s FROM stage_samples GROUP BY ALL
), halves AS (
    SELECT activity_id,
        avg(speed_m_s / heart_rate_bpm) FILTER (2::BIGINT * elapsed_s < end_s) AS early,
        avg(speed_m_s / heart_rate_bpm) FILTER (2::BIGINT * elapsed_s >= end_s) AS late
    FROM stage_samples JOIN ends USING (activity_id)
    WHERE speed_m_s > 0.5 AND heart_rate_bpm <> 0
    GROUP BY ALL
)
SELECT m.*, CASE WHEN hr_coverage_pct >= 0.8 AND early <> 0 THEN 1 - late / early END AS aerobic_decoupling_pct
FROM stream_sensor_metrics m LEFT JOIN halves USING (activity_id)
