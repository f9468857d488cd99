WITH latest AS (
    SELECT athlete_id, day_type, unnest(targets, recursive := true)
    FROM nutrition_goals g
    WHERE synced_at = (
        SELECT max(synced_at) FROM nutrition_goals o WHERE o.athlete_id = g.athlete_id AND o.day_type = g.day_type)
), parts AS (
    SELECT athlete_id, day_type, $number(cell) AS amount,
        unnest(regexp_extract(
            heading,
            '^(Calories|(?:Protein|Carbs|Fat) \(g\))(?: \((\d\d?/\d\d?/)(\d\d) - (?:(\d\d?/\d\d?/)(\d\d)|present)\))?$',
            ['measure', 'from_day', 'from_year', 'to_day', 'to_year']))
    FROM latest
), dated AS (
    SELECT athlete_id, day_type, measure, amount,
        try_strptime(from_day || '20' || from_year, '%m/%d/%Y')::DATE AS valid_from,
        try_strptime(to_day || '20' || to_year, '%m/%d/%Y')::DATE + 1 AS valid_to
    FROM parts
    WHERE valid_from IS NOT NULL AND (valid_to IS NOT NULL OR coalesce(to_day, '') = '')
), closed_sheets AS (
    SELECT athlete_id, day_type, max(valid_to) AS valid_from
    FROM dated GROUP BY ALL HAVING count(valid_to) = count(*)
), cells AS (
    SELECT * FROM dated
    UNION ALL BY NAME
    SELECT athlete_id, day_type, measure, amount, valid_from
    FROM parts JOIN closed_sheets USING (athlete_id, day_type)
    WHERE measure <> '' AND coalesce(from_day, '') = ''
)
SELECT athlete_id, format('{}|{}', day_type, valid_from) AS goal_id, day_type, valid_from,
    first(valid_to ORDER BY valid_to DESC NULLS FIRST) AS valid_to,
    min(amount) FILTER (measure = 'Calories') AS calories_goal,
    min(amount) FILTER (measure = 'Protein (g)') AS protein_g_goal,
    min(amount) FILTER (measure = 'Carbs (g)') AS carbs_g_goal,
    min(amount) FILTER (measure = 'Fat (g)') AS fat_g_goal
FROM cells
GROUP BY athlete_id, day_type, valid_from
