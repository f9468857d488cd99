WITH latest AS (
    SELECT DISTINCT ON (athlete_id) athlete_id, build_id, body
    FROM build_logs
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END
    ORDER BY finished_at DESC, build_id DESC
), logs AS (
    SELECT athlete_id, build_id,
        [r FOR r IN from_json(
                body -> 'results', '[{"unique_id": "VARCHAR", "status": "VARCHAR", "failures": "BIGINT"}]')
            IF split_part(r.unique_id, '.', 1) IN ('test', 'unit_test')] AS checks
    FROM latest
), counted AS (
    SELECT athlete_id, build_id,
        len([r FOR r IN checks IF r.status = 'pass']) AS passed,
        len([r FOR r IN checks IF r.status = 'warn']) AS warned,
        len([r FOR r IN checks IF r.status IN ('fail', 'error')]) AS failed,
        len(checks) AS total,
        [{'test': string_split(r.unique_id, '.')[3], 'failures': ifnull(r.failures, 0)}
            FOR r IN checks IF r.status = 'warn'] AS warnings
    FROM logs
)
SELECT *, [
    CASE
        WHEN w.test LIKE '%fresh%'
            THEN 'Food is still being logged but no new runs have come in, so the run import may have stalled.'
        WHEN w.test LIKE '%macro%'
            THEN 'On some days the calories logged do not match the protein, carbs and fat logged.'
        ELSE 'A data check found rows that are worth a look.'
    END FOR w IN warnings] AS messages
FROM counted
