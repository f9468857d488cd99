WITH points AS (
    SELECT activity_id, elapsed_s::BIGINT AS t, round(distance_m * 10) AS dm FROM stage_samples
), starts AS (
    SELECT *, unnest([400, 1000, 1609, 5000]) AS target_m FROM points
), times AS (
    SELECT a.activity_id, target_m, a.t, min(b.t) - a.t AS secs
    FROM starts a JOIN points b ON a.activity_id = b.activity_id AND b.t > a.t AND b.dm >= a.dm + 10 * target_m
    GROUP BY a.activity_id, target_m, a.t
), best AS (
    SELECT DISTINCT ON (activity_id, target_m) athlete_id, activity_id, run_date, target_m,
        secs AS best_time_s, t::INT AS start_elapsed_s
    FROM times JOIN valid_runs USING (activity_id)
    ORDER BY secs, t
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM best past
    WHERE past.athlete_id = best.athlete_id AND past.target_m = best.target_m AND past.best_time_s <= best.best_time_s
        AND (past.run_date, past.activity_id) < (best.run_date, best.activity_id)) AS is_record
FROM best
