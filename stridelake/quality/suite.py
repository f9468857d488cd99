"""Run data quality checks and record their results."""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import literal, named
from stridelake.operators.frames import union_by_name
from stridelake.plans.logbook import Logbook
from stridelake.quality.catalog import ERROR, ALL_CHECKS, Check
from stridelake.quality.health import explain_warnings
from stridelake.session import map_concurrently
from stridelake.sources.warehouse import Release

log = logging.getLogger(__name__)

BUILD_LOG = "build_log"
ATHLETE_HEALTH = "athlete_health"

_RESULT_SCHEMA = pa.schema(
    {
        "check_name": pa.string(),
        "subject": pa.string(),
        "severity": pa.string(),
        "failures": pa.int64(),
        "status": pa.string(),
        "execution_time": pa.float64(),
    }
)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. `status` is 'pass', 'warn' or 'fail', or 'error' if the check could not run."""

    check_name: str
    subject: str
    severity: str
    failures: int | None
    status: str
    execution_time: float


@dataclass(frozen=True)
class SuiteReport:
    """The results of a set of checks."""

    results: tuple[CheckResult, ...]

    @property
    def failed(self) -> bool:
        """Whether any error-level check did not pass."""
        return any(
            result.severity == ERROR and result.status != "pass"
            for result in self.results
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        return spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, self.results)), _RESULT_SCHEMA)
        )

    def write(self, spark: SparkSession, release: Release) -> None:
        """Write the results as a JSON build log, in the format that `summarise_check_health` expects."""
        result_expr = """struct(
            concat_ws('.', 'test', 'stridelake', check_name, subject) AS unique_id,
            status, failures, execution_time)"""
        build_log = (
            self.to_frame(spark)
            .coalesce(1)
            .agg(
                *named(
                    metadata="struct(current_timestamp() AS generated_at)",
                    results=f"collect_list({result_expr})",
                )
            )
        )
        build_log.write.json(release.path(BUILD_LOG), ignoreNullFields=False)


ReportListener = Callable[[SuiteReport], None]


def ignore_report(report: SuiteReport) -> None:
    """No-op report listener for callers that only need the log."""


def run_checks(book: Logbook, checks: Iterable[Check] = ALL_CHECKS) -> SuiteReport:
    """Count each check's violations. Checks run as separate jobs, so a Spark error in one does not stop the others."""
    report = SuiteReport(
        tuple(
            map_concurrently(book.spark, lambda check: _run_check(book, check), checks)
        )
    )
    flagged = [result for result in report.results if result.status != "pass"]
    for result in flagged:
        log.warning(
            "%s: %s on %s found %s rows",
            result.status,
            result.check_name,
            result.subject,
            result.failures,
        )
    level = (
        logging.ERROR if report.failed else logging.WARNING if flagged else logging.INFO
    )
    log.log(
        level,
        "%d of %d data checks passed",
        len(report.results) - len(flagged),
        len(report.results),
    )
    return report


def athlete_health(
    book: Logbook, report: SuiteReport, checks: Iterable[Check] = ALL_CHECKS
) -> DataFrame:
    """Build the dashboard's health summary of a report's `checks` for each athlete in the calendar.

    Violations are attributed to athletes by `athlete_id` or `activity_id`. A check that could not run
    counts as failed for every athlete. Only checks with violations are queried again.
    """
    # Add a placeholder row per athlete so that athletes without violations also appear.
    athletes = book.athlete_calendar.select("athlete_id").distinct()
    placeholder_columns = named(
        check_name="string(NULL)",
        subject="string(NULL)",
        status="string(NULL)",
        count="0L",
    )
    violation_dfs = [
        check.offences(book).select(
            "*",
            *named(
                check_name=literal(check.name),
                subject=literal(check.subject),
                status=literal(result.status),
            ),
        )
        for check, result in zip(checks, report.results)
        if result.failures
    ]
    count_dfs = [athletes.select("*", *placeholder_columns)]
    if violation_dfs:
        athlete_lookup = book.activities.select(
            "activity_id", *named(owner="athlete_id")
        )
        violation_counts = (
            union_by_name(violation_dfs)
            .groupBy(*violation_dfs[0].columns)
            .count()
            .join(athlete_lookup, "activity_id", "left")
        )
        count_dfs.append(
            violation_counts.select(
                *named(athlete_id="coalesce(athlete_id, owner)"),
                *count_dfs[0].columns[1:],
            )
        )

    n_checks = len(report.results)
    n_errors = sum(result.status == "error" for result in report.results)
    return explain_warnings(
        union_by_name(count_dfs)
        .groupBy("athlete_id", "check_name", "subject", "status")
        .agg(*named(failures="sum(count)"))
        .groupBy("athlete_id")
        .agg(
            *named(
                is_known="count_if(check_name IS NULL) > 0",
                warned="count_if(status = 'warn')",
                failed=f"count_if(status = 'fail') + {n_errors}",
                warnings="sort_array(collect_list(IF(status = 'warn', struct(check_name AS test, failures), NULL)))",
            )
        )
        .filter("is_known")
        .select(
            "*", *named(passed=f"{n_checks} - warned - failed", total=f"{n_checks}L")
        )
        .select("athlete_id", "passed", "warned", "failed", "total", "warnings")
    )


def _run_check(book: Logbook, check: Check) -> CheckResult:
    start_time = time.monotonic()
    try:
        failures = check.offences(book).count()
        status = (
            "pass" if not failures else "fail" if check.severity == ERROR else "warn"
        )
    except (PySparkException, Py4JJavaError):
        log.exception("%s on %s could not run", check.name, check.subject)
        failures, status = None, "error"
    elapsed_s = round(time.monotonic() - start_time, 2)
    return CheckResult(
        check.name, check.subject, check.severity, failures, status, elapsed_s
    )
