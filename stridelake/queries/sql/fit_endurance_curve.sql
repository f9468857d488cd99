WITH lines AS (
    SELECT athlete_id, count(*) AS runs, covar_pop(x, y) / var_pop(x) AS exponent,
        exp(avg(y) - exponent * avg(x)) AS time_1k_s
    FROM (SELECT athlete_id, ln(distance_m / 1000) AS x, ln(moving_time_s) AS y FROM baseline_runs)
    GROUP BY athlete_id
    HAVING runs >= 5 AND count(DISTINCT x) > 1
)
SELECT *, time_1k_s * pow(5, exponent) AS time_5k_s, time_1k_s * pow(10, exponent) AS time_10k_s FROM lines
