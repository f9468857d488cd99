WITH usable AS (
    SELECT * FROM stage_samples WHERE speed_m_s + distance_m IS NOT NULL
), wanted AS (
    SELECT *, unnest(range(elapsed_s::BIGINT - 6, elapsed_s::BIGINT + 7)) AS near_s FROM usable
)
SELECT s.activity_id, s.elapsed_s, s.distance_m, s.heart_rate_bpm, s.speed_m_s, avg(near.speed_m_s) AS smooth_speed
FROM wanted s JOIN usable near ON near.activity_id = s.activity_id AND near.elapsed_s = s.near_s
GROUP BY ALL
