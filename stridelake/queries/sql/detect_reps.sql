SELECT * EXCLUDE (origin) FROM reps_of_both_origins WHERE origin = 'detected'
