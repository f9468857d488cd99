SELECT * EXCLUDE (total_rep_time_s) FROM stream_workout_detection
