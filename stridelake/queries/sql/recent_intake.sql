SELECT d.athlete_id, d.log_date, avg(past.calories) AS calories_3d_avg, avg(past.protein_g) AS protein_g_3d_avg
FROM stage_dailies d
JOIN stage_dailies past ON past.athlete_id = d.athlete_id AND d.log_date - past.log_date IN (0, 1, 2)
GROUP BY ALL
