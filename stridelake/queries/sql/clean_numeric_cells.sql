WITH judged AS (
    SELECT table_name, column_name, $number(cell) AS x,
        CASE
            WHEN x IS NOT NULL THEN 'number'
            WHEN coalesce(trim(cell, ' '), '') = '' THEN 'blank'
            WHEN trim(cell, ' ') LIKE '#%' THEN 'error'
            ELSE 'other'
        END AS kind
    FROM text_cells
    WHERE CASE table_name
        WHEN 'run_laps' THEN column_name LIKE 'session%'
        WHEN 'sensor_samples' THEN column_name IN ('distance_m', 'heartrate', 'altitude', 'velocity_smooth')
        WHEN 'nutrition_dailies' THEN column_name IN ('protein', 'carbs', 'fat', 'calories', 'maintenance_calories')
        ELSE column_name IN ('distance_m', 'elapsed_time_s', 'avg_hr', 'avg_grade_pct', 'elev_gain_m', 'elev_loss_m')
    END
)
SELECT table_name, column_name,
    count(*) FILTER (kind = 'number') AS number_cells,
    count(*) FILTER (kind = 'blank') AS blank_cells,
    count(*) FILTER (kind = 'error') AS error_cells,
    count(*) FILTER (kind = 'other') AS other_cells,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM judged
GROUP BY ALL
