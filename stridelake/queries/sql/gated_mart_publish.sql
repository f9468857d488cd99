WITH failing AS (
    SELECT DISTINCT athlete_id,
        CASE check_name
            WHEN 'check_goal_overlaps' THEN 'nutrition_goals'
            WHEN 'check_split_totals' THEN 'km_splits'
            ELSE split_part(subject, '.', 1)
        END AS source
    FROM source_violations
)
SELECT m.athlete_id, mart, count(source) = 0 AS is_published,
    ifnull(string_agg(source, ',' ORDER BY source), '') AS failed_sources,
    if(is_published, row_count, 0) AS published_rows
FROM build_all_marts m
LEFT JOIN failing f ON f.athlete_id = m.athlete_id AND CASE source
    WHEN 'run_laps' THEN true
    WHEN 'mile_splits' THEN mart = 'run_split_facts'
    WHEN 'nutrition_goals' THEN mart IN ('daily_nutrition_facts', 'weekly_summary')
    WHEN 'nutrition_dailies'
        THEN mart IN ('daily_nutrition_facts', 'weekly_summary', 'training_load_daily', 'athlete_calendar')
    ELSE mart <> 'athlete_calendar'
END
GROUP BY m.athlete_id, mart, row_count
