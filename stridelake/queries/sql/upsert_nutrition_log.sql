SELECT athlete_id, log_date, d.day_type, d.protein_g, d.calories, calories_3d_avg, protein_g_3d_avg,
    count(DISTINCT synced_at) AS versions, min(synced_at) AS first_synced_at, max(synced_at) AS last_synced_at
FROM stage_dailies d NATURAL JOIN recent_intake JOIN readable_dailies USING (athlete_id, log_date)
GROUP BY ALL
