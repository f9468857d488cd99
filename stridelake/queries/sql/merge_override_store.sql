SELECT * FROM last_saves SEMI JOIN stage_activities USING (activity_id)
WHERE run_type = if(activity_id IN (SELECT activity_id FROM detect_reps), 'normal', 'workout')
