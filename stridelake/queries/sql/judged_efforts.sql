WITH sized AS (
    SELECT *, end_s - start_s AS secs, end_distance_m - start_distance_m AS gps,
        list_sort([
            {'misfit': greatest(gps, m) / least(gps, m), 'm': m}
            FOR m IN [200, 300, 400, 500, 600, 800, 1000, 1200, 1500, 1609, 2000, 3000, 5000]
        ])[1] AS closest
    FROM edges_of_all_runs JOIN efforts_of_all_runs USING (activity_id, effort_id)
), measured AS (
    SELECT sized.*, u.usual_speed, CASE WHEN closest.misfit < 1.1 THEN closest.m END AS nominal,
        ifnull(nominal, gps) AS metres,
        has_contrast AND (round(metres / secs / u.usual_speed, 9) < 1.1) IS NOT TRUE AS is_hard
    FROM sized LEFT JOIN usual_speed u USING (activity_id)
    WHERE round(secs, 9) >= 30 AND round(gps, 9) >= 100
)
SELECT *, activity_id IN (SELECT activity_id FROM measured WHERE is_hard GROUP BY ALL HAVING count(*) > 1) AS is_workout
FROM measured
