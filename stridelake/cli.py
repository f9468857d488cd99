"""Command-line interface. Run `python -m stridelake`, or pass this package's `__main__.py` to spark-submit."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import DEFAULT_FRESHNESS_DAYS, DEFAULT_HR_MAX, Settings
from stridelake.plans.build import build_marts, dry_run_build
from stridelake.plans.diff import diff_builds
from stridelake.plans.export import EXPORTED_MARTS, export_dashboard
from stridelake.plans.gate import publish_with_quality_gate
from stridelake.plans.logbook import Logbook
from stridelake.quality.suite import ATHLETE_HEALTH, SuiteReport
from stridelake.session import start_session
from stridelake.sources.csv import land_raw, read_raw_folders
from stridelake.sources.json import export_json
from stridelake.sources.parquet import OPTIONAL_TABLES, ParquetTables, write_parquet
from stridelake.sources.schemas import SHEET_TABLES
from stridelake.sources.warehouse import Warehouse
from stridelake.sources.workbooks import read_sheet_export

JOB_MODULES = (
    "jobs",
    "marts",
    "staging",
    "runs",
    "quality",
    "dashboard",
    "analysis",
    "incremental",
    "streaming",
    "learning",
)

WRITERS = {"parquet": write_parquet, "csv": land_raw, "json": export_json}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `stridelake.queries`, keyed by name."""
    modules = [
        importlib.import_module(f"stridelake.queries.{name}") for name in JOB_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(hr_max=args.hr_max, freshness_warn_days=args.freshness_days)


def _open_logbook(spark: SparkSession, args: argparse.Namespace) -> Logbook:
    parquet_tables = ParquetTables(spark, args.raw)
    if args.raw_format == "sheet":
        raw_tables = read_sheet_export(spark, args.raw, args.athlete_id)
    elif args.raw_format == "csv":
        raw_tables = read_raw_folders(spark, args.raw, SHEET_TABLES) | {
            table: parquet_tables[table] for table in OPTIONAL_TABLES
        }
    else:
        raw_tables = parquet_tables
    return Logbook(spark, raw_tables, _settings(args))


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    return int(
        build_marts(_open_logbook(spark, args), Warehouse(spark, args.warehouse)).failed
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    return int(
        dry_run_build(
            _open_logbook(spark, args), Warehouse(spark, args.warehouse)
        ).failed
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    outcomes = publish_with_quality_gate(
        _open_logbook(spark, args), Warehouse(spark, args.warehouse)
    )
    athlete_counts = (
        outcomes.groupBy("mart", "is_published")
        .count()
        .withColumnRenamed("count", "athletes")
    )
    athlete_counts.sort("mart", "is_published").show(truncate=False)
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    logbook = _open_logbook(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    logbook.use_published(warehouse, EXPORTED_MARTS)
    health_matches_build = (
        warehouse.find(ATHLETE_HEALTH)
        == warehouse.path("run_facts").removesuffix("run_facts") + ATHLETE_HEALTH
    )
    health = warehouse.table(ATHLETE_HEALTH) if health_matches_build else None
    overrides = (
        ParquetTables(spark, args.raw)["run_overrides"]
        if args.apply_overrides
        else None
    )
    print(
        export_dashboard(
            logbook, Warehouse(spark, args.out), args.label, health, overrides
        )
    )
    return 0


def _diff(spark: SparkSession, args: argparse.Namespace) -> int:
    _save_or_show(
        diff_builds(Warehouse(spark, args.earlier), Warehouse(spark, args.later)), args
    )
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = available_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        "out_dir": args.out,
        "interval": args.interval,
        "batch_bytes": args.batch_bytes,
        "label": args.label,
    }
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if _settings(args) != Settings():
        job_kwargs["settings"] = _settings(args)
    if unsupported := job_kwargs.keys() - job_params.keys():
        raise SystemExit(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    reports: list[SuiteReport] = []
    if "on_report" in job_params:
        job_kwargs["on_report"] = reports.append
    _save_or_show(job(spark, args.raw, **job_kwargs), args)
    return int(any(report.failed for report in reports))


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        WRITERS[args.save_format](result, args.save)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--raw", required=True, help="folder of raw tables")
    common_parser.add_argument(
        "--hr-max",
        type=int,
        default=DEFAULT_HR_MAX,
        help="maximum heart rate for the zones",
    )
    common_parser.add_argument(
        "--freshness-days",
        type=int,
        default=DEFAULT_FRESHNESS_DAYS,
        help="days the food log may lead the runs",
    )

    marts_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    marts_parser.add_argument(
        "--warehouse", required=True, help="folder that holds the marts"
    )
    marts_parser.add_argument(
        "--raw-format", choices=["parquet", "csv", "sheet"], default="parquet"
    )
    marts_parser.add_argument(
        "--athlete-id", type=int, default=1, help="owner of a 'sheet' export"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="new folder for the result; otherwise its first rows are shown"
    )
    output_parser.add_argument(
        "--save-format", choices=list(WRITERS), default="parquet"
    )

    parser = argparse.ArgumentParser(
        "stridelake", description="Running and nutrition analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable | None, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "List the jobs that 'run' accepts.")
    add_command(
        "build",
        _build,
        "Build, check and publish the marts. Exits 1 if an error-level check fails.",
        marts_parser,
    )
    add_command(
        "check",
        _check,
        "Run the checks without publishing marts. Exits 1 if an error-level one fails.",
        marts_parser,
    )
    add_command(
        "publish",
        _publish,
        "Publish the marts of the athletes whose sources pass their checks.",
        marts_parser,
    )

    export_parser = add_command(
        "export",
        _export,
        "Export the dashboard's JSON from published marts.",
        marts_parser,
    )
    export_parser.add_argument("--out", required=True, help="folder for the export")
    export_parser.add_argument(
        "--label", default="personal", help="dataset name shown on the page"
    )
    export_parser.add_argument(
        "--apply-overrides",
        action="store_true",
        help="show reps as the athletes have chosen",
    )

    diff_parser = add_command(
        "diff",
        _diff,
        "List the mart rows that differ between two builds.",
        output_parser,
    )
    diff_parser.add_argument(
        "--earlier", required=True, help="folder that holds the earlier marts"
    )
    diff_parser.add_argument(
        "--later", required=True, help="folder that holds the later marts"
    )

    run_parser = add_command(
        "run",
        _run,
        "Run one job on raw Parquet. Exits 1 if an error-level check fails.",
        common_parser,
        output_parser,
    )
    run_parser.add_argument("job", choices=list(available_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--out", help="folder for what the job stores; a new scratch folder by default"
    )
    run_parser.add_argument(
        "--label", help="dataset name shown on the page, for a job that exports"
    )
    run_parser.add_argument(
        "--interval", help="keep a streaming job running, for example '1 minute'"
    )
    run_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="most bytes of raw files in a streaming job's micro-batch",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in available_jobs().items():
            print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    return args.action(SparkSession.getActiveSession() or start_session(), args)
