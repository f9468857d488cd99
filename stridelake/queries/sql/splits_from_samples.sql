WITH RECURSIVE points AS (
    SELECT activity_id, elapsed_s::BIGINT AS t, distance_m AS d, heart_rate_bpm AS hr
    FROM stage_samples WHERE distance_m IS NOT NULL
), cuts AS (
    SELECT activity_id, unnest(['km', 'mi']) AS split_unit, unnest([1000000, 1609344])::BIGINT AS unit_mm,
        0 AS n, NULL::BIGINT AS t0, min(t) AS t1
    FROM points GROUP BY activity_id
    UNION ALL
    SELECT c.activity_id, split_unit, unit_mm, n + 1, t1, ifnull(min(t) FILTER (d >= (n + 1) * unit_mm / 1000), max(t))
    FROM cuts c JOIN points p ON p.activity_id = c.activity_id AND p.t > c.t1
    GROUP BY c.activity_id, split_unit, unit_mm, n, t1
), measured AS (
    SELECT c.activity_id, split_unit, unit_mm, n, t1 - t0 AS secs,
        round(arg_max(d, t) - arg_min(d, t), 1) AS metres, round(avg(hr), 1) AS avg_hr
    FROM cuts c JOIN points p ON p.activity_id = c.activity_id AND t BETWEEN t0 AND t1
    GROUP BY ALL
)
SELECT activity_id, split_unit, n AS split_number, metres AS distance_m, secs AS elapsed_time_s,
    secs / metres * unit_mm / 1000 AS pace_s_per_unit,
    printf('%d.%02d', whole // 60, whole % 60) AS pace_text, avg_hr
FROM (SELECT *, secs * unit_mm // (metres * 1000)::BIGINT AS whole FROM measured WHERE metres > 0)
