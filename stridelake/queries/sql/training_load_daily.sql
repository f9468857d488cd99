WITH days AS (
    SELECT athlete_id, min(run_date) AS first_day, unnest(range(max(run_date) - min(run_date) + 1))::INT AS n
    FROM stage_activities GROUP BY athlete_id
), aged AS (
    SELECT d.athlete_id, n, first_day + n AS date_day, first_day + n - run_date AS age, km
    FROM days d
    LEFT JOIN valid_runs r ON r.athlete_id = d.athlete_id AND run_date BETWEEN first_day + n - 27 AND first_day + n
)
SELECT athlete_id, date_day,
    count(*) FILTER (age = 0) AS runs,
    sum(if(age = 0, km, 0))::DOUBLE AS run_km,
    sum(if(age < 7, km, 0))::DOUBLE AS acute_7d_km,
    sum(ifnull(km, 0))::DOUBLE AS chronic_28d_km,
    CASE WHEN n >= 27 THEN 4 * acute_7d_km / sum(km) END AS acute_chronic_ratio
FROM aged
GROUP BY athlete_id, date_day, n
