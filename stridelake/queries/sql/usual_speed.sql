WITH days AS (
    SELECT d.athlete_id, d.run_date, count(*) AS baseline_runs, quantile_cont(speed, 0.5) AS usual_speed
    FROM (SELECT DISTINCT athlete_id, run_date FROM stage_activities) d
    JOIN baseline_runs past ON past.athlete_id = d.athlete_id AND d.run_date - past.run_date BETWEEN 0 AND 60
    GROUP BY ALL
)
SELECT athlete_id, activity_id, run_date, baseline_runs, usual_speed
FROM stage_activities JOIN days USING (athlete_id, run_date)
