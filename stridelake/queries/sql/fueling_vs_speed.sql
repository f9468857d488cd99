SELECT r.athlete_id, count(*) AS pairs, avg(carbs_g) AS avg_carbs_g, avg(speed / u.usual_speed) AS avg_relative_speed,
    CASE WHEN count(DISTINCT carbs_g) > 1 AND count(DISTINCT round(speed / u.usual_speed, 9)) > 1
        THEN corr(carbs_g, speed / u.usual_speed) END AS correlation
FROM baseline_runs r
JOIN usual_speed u USING (activity_id)
JOIN stage_dailies d ON d.athlete_id = r.athlete_id AND log_date = r.run_date - 1
WHERE carbs_g IS NOT NULL
GROUP BY r.athlete_id
HAVING pairs >= 5
