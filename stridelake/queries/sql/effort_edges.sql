SELECT * FROM edges_of_all_runs SEMI JOIN fast_efforts USING (activity_id, effort_id)
