SELECT 'check_repeated_keys' AS check_name, subject, athlete_id FROM check_repeated_keys
UNION ALL SELECT 'check_required_values', subject, athlete_id FROM check_required_values
UNION ALL SELECT 'check_orphan_rows', subject, athlete_id FROM check_orphan_rows
UNION ALL SELECT 'check_source_ranges', subject, athlete_id FROM check_source_ranges
UNION ALL SELECT 'rejected_rows', subject, athlete_id FROM rejected_rows WHERE subject <> 'nutrition_dailies'
UNION ALL SELECT 'check_goal_overlaps', 'all', athlete_id FROM check_goal_overlaps
UNION ALL SELECT 'check_split_totals', 'all', athlete_id FROM check_split_totals
