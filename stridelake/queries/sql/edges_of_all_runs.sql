WITH steps AS (
    SELECT a.activity_id, a.elapsed_s::DOUBLE AS t0, a.speed_m_s AS v0, a.distance_m AS d0,
        b.elapsed_s::DOUBLE AS t1, b.speed_m_s AS v1, b.distance_m AS d1
    FROM smoothed_speed a ASOF LEFT JOIN smoothed_speed b ON a.activity_id = b.activity_id AND a.elapsed_s < b.elapsed_s
), sides AS (
    SELECT activity_id, effort_id, unnest([true, false]) AS is_start, unnest([first_fast_s, last_fast_s]) AS rough,
        (rep_speed + unnest([ifnull(before_speed, rep_speed), ifnull(after_speed, rep_speed)])) / 2 AS level
    FROM efforts_of_all_runs
), crossings AS (
    SELECT DISTINCT ON (activity_id, effort_id, is_start) activity_id, effort_id, is_start,
        t0 + (level - v0) / (v1 - v0) * (t1 - t0) AS crossed
    FROM sides JOIN steps USING (activity_id)
    WHERE abs(if(is_start, t1, t0) - rough) <= 16 AND (v0 < level) = is_start AND (v1 >= level) = is_start
    ORDER BY abs(if(is_start, t1, t0) - rough), t0
), timed AS (
    SELECT activity_id, effort_id, is_start, ifnull(crossed, rough) AS t
    FROM sides LEFT JOIN crossings USING (activity_id, effort_id, is_start)
), placed AS (
    SELECT timed.*, if(t1 IS NULL, d0, d0 + (t - t0) / (t1 - t0) * (d1 - d0)) AS d
    FROM timed ASOF JOIN steps ON timed.activity_id = steps.activity_id AND t >= t0
)
SELECT activity_id, effort_id,
    max(t) FILTER (is_start) AS start_s, max(t) FILTER (NOT is_start) AS end_s,
    max(d) FILTER (is_start) AS start_distance_m, max(d) FILTER (NOT is_start) AS end_distance_m
FROM placed
GROUP BY ALL
