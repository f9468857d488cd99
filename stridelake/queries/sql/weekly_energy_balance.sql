WITH weeks AS (
    SELECT athlete_id, log_date - (isodow(log_date) - 1)::INT AS week_start, count(*) AS day_count,
        sum(calories) AS calories, sum(maintenance_calories) AS maintenance_calories,
        sum(calories - maintenance_calories) AS balance
    FROM stage_dailies WHERE calories - maintenance_calories IS NOT NULL GROUP BY ALL
)
SELECT *,
    (SELECT sum(balance) FROM weeks past WHERE past.athlete_id = w.athlete_id AND past.week_start <= w.week_start)
        AS cumulative_balance,
    (SELECT ifnull(sum(km), 0)::DOUBLE FROM valid_runs r
        WHERE r.athlete_id = w.athlete_id AND run_date - week_start BETWEEN 0 AND 6) AS run_km
FROM weeks w
