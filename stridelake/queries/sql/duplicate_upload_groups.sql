WITH RECURSIVE links AS (
    SELECT a.activity_id AS one, b.activity_id AS other
    FROM valid_runs a JOIN valid_runs b USING (athlete_id, run_date)
    WHERE a.moving_time_s > 0 AND b.moving_time_s > 0
        AND greatest(a.distance_m, b.distance_m) <= 1.01 * least(a.distance_m, b.distance_m)
        AND greatest(a.moving_time_s, b.moving_time_s) <= 1.01 * least(a.moving_time_s, b.moving_time_s)
), reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT athlete_id, activity_id, run_date, min(other) AS group_id, count(*) AS group_size,
    group_id <> activity_id AS is_duplicate
FROM reach JOIN valid_runs ON activity_id = one
GROUP BY athlete_id, activity_id, run_date
HAVING group_size > 1
