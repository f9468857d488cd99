WITH shares AS (
    SELECT r.athlete_id, activity_id, run_date - (isodow(run_date) - 1)::INT AS week_start, w,
        if(a.hr_max > 0, a.hr_max, 190) AS top, round(100 * heart_rate_bpm / top, 9) AS pct
    FROM valid_runs r LEFT JOIN athlete_settings a USING (athlete_id) JOIN weighted_samples USING (activity_id)
)
SELECT athlete_id, week_start, top AS hr_max, count(DISTINCT activity_id) AS runs,
    sum(if(pct < 60, w, 0))::BIGINT AS hr_zone_1_s,
    sum(if(pct >= 60 AND pct < 70, w, 0))::BIGINT AS hr_zone_2_s,
    sum(if(pct >= 70 AND pct < 80, w, 0))::BIGINT AS hr_zone_3_s,
    sum(if(pct >= 80 AND pct < 90, w, 0))::BIGINT AS hr_zone_4_s,
    sum(if(pct >= 90, w, 0))::BIGINT AS hr_zone_5_s,
    sum(if(pct IS NULL, w, 0))::BIGINT AS no_hr_s
FROM shares
GROUP BY ALL
