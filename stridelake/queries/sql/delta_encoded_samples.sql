WITH series AS (
    SELECT r.athlete_id, activity_id,
        list(elapsed_s::BIGINT ORDER BY elapsed_s) AS ts,
        list(round(s.distance_m * 10)::BIGINT ORDER BY elapsed_s) AS dms,
        list(round(speed_m_s * 100)::BIGINT ORDER BY elapsed_s) AS speed_cm_s
    FROM valid_runs r JOIN dataset_bounds USING (athlete_id) JOIN stage_samples s USING (activity_id)
    WHERE NOT is_manual_entry AND latest_run - run_date <= 45 AND s.distance_m + speed_m_s IS NOT NULL
    GROUP BY ALL
)
SELECT athlete_id, activity_id,
    list_transform(ts, lambda t, i: t - ifnull(ts[i - 1], 0)) AS delta_s,
    list_transform(dms, lambda dm, i: dm - ifnull(dms[i - 1], 0)) AS delta_dm,
    speed_cm_s
FROM series
