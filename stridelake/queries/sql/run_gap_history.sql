WITH days AS (
    SELECT DISTINCT athlete_id, run_date FROM stage_activities
), gaps AS (
    SELECT a.athlete_id, a.run_date AS last_run, b.run_date AS next_run, (b.run_date - a.run_date)::INT AS gap_days
    FROM days a ASOF JOIN days b ON a.athlete_id = b.athlete_id AND a.run_date < b.run_date
)
SELECT gaps.*, count(*) AS logged_days, count(*) FILTER (day_type IN ('Run Only', 'Lift + Run')) AS planned_run_days
FROM gaps JOIN stage_dailies USING (athlete_id)
WHERE gap_days > 7 AND log_date > last_run AND log_date < next_run
GROUP BY ALL
