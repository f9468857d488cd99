SELECT DISTINCT ON (activity_id) activity_id, athlete_id, override_id, run_type, saved_at
FROM run_overrides
ORDER BY saved_at DESC, override_id DESC
