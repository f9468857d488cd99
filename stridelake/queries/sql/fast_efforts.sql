SELECT * EXCLUDE (has_contrast) FROM efforts_of_all_runs WHERE has_contrast
