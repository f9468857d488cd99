SELECT s.*, coalesce(later.elapsed_s::BIGINT - s.elapsed_s, 1) AS w
FROM stage_samples s
ASOF LEFT JOIN stage_samples later ON s.activity_id = later.activity_id AND s.elapsed_s < later.elapsed_s
