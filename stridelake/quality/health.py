"""Data health summaries for the dashboard, parsed from JSON build logs."""

from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, named

LOG_SCHEMA = "struct<results: array<string>>"
RESULT_SCHEMA = "struct<unique_id: string, status: string, failures: string>"

# User-facing warning messages, keyed by a substring of the check name.
WARNING_MESSAGES = {
    "fresh": "Food is still being logged but no new runs have come in, so the run import may have stalled.",
    "macro": "On some days the calories logged do not match the protein, carbs and fat logged.",
}
DEFAULT_WARNING_MESSAGE = "A data check found rows that are worth a look."

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def latest_usable_logs(build_logs: DataFrame) -> DataFrame:
    """Return the `build_id` and `results` of each athlete's latest usable log, with a count of `unusable_logs`.

    A log is usable if it is a JSON object with a results array. Spark stops parsing after the first
    JSON value, so the body is wrapped in an array to detect trailing content.
    """
    items_expr = f"from_json(concat('[', body, ', null]'), {literal(f'array<{LOG_SCHEMA}>')}, {_STRICT_JSON_OPTIONS})"
    return (
        build_logs.select("*", *named(items=items_expr))
        .select(
            "*", *named(results="IF(array_size(items) = 2, items[0].results, NULL)")
        )
        .groupBy("athlete_id")
        .agg(
            *named(
                latest="max(struct(finished_at, build_id, results)) FILTER (WHERE results IS NOT NULL)",
                unusable_logs="count_if(results IS NULL)",
            )
        )
        .selectExpr("athlete_id", "latest.build_id", "latest.results", "unusable_logs")
    )


def summarise_check_health(logs: DataFrame) -> DataFrame:
    """Count the checks in each athlete's latest log by status and add warning messages."""
    checks_expr = f"""filter(
        transform(results, text -> from_json(text, {literal(RESULT_SCHEMA)})),
        result -> substring_index(result.unique_id, '.', 1) IN ('test', 'unit_test'))"""
    warnings_expr = r"""transform(
        filter(checks, result -> result.status = 'warn'),
        result -> struct(
            get(split(result.unique_id, r'\.'), 2) AS test,
            coalesce(try_cast(result.failures AS BIGINT), 0) AS failures))"""

    def count_checks(condition: str) -> str:
        return f"bigint(size(filter(checks, result -> {condition})))"

    return explain_warnings(
        logs.filter("results IS NOT NULL")
        .select("athlete_id", "build_id", *named(checks=checks_expr))
        .select(
            "athlete_id",
            "build_id",
            *named(
                passed=count_checks("result.status = 'pass'"),
                warned=count_checks("result.status = 'warn'"),
                failed=count_checks("result.status IN ('fail', 'error')"),
                total="bigint(size(checks))",
                warnings=warnings_expr,
            ),
        )
    )


def explain_warnings(health: DataFrame) -> DataFrame:
    """Add a `messages` column with a user-facing message for each entry in `warnings`."""
    when_clauses = " ".join(
        f"WHEN contains(warning.test, {literal(keyword)}) THEN {literal(message)}"
        for keyword, message in WARNING_MESSAGES.items()
    )
    messages_expr = f"transform(warnings, warning -> CASE {when_clauses} ELSE {literal(DEFAULT_WARNING_MESSAGE)} END)"
    return health.select("*", *named(messages=messages_expr))
