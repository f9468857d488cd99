"""Read and write raw tables as CSV directories, without trimming, type inference or comment parsing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.cells import moment_text, number_text
from stridelake.functions.sql import literal, quoted
from stridelake.session import map_concurrently
from stridelake.sources.schemas import RAW_COLUMNS, raw_schema, require_columns

# Standard CSV: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}

# Fields may contain line breaks, so files are not splittable. Line endings are detected per file.
READ_OPTIONS = {**_DIALECT, "multiLine": True}

# Limit the rows per file to preserve read parallelism.
ROWS_PER_FILE = 100_000

# Spreadsheet data is repetitive enough to compress well at gzip's fastest level.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def format_cell(column: str, sql_type: str) -> str:
    """Return SQL that formats a typed column as spreadsheet text."""
    if sql_type in ("double", "float"):
        return number_text(column)
    return (
        moment_text(column) if sql_type.startswith("timestamp") else f"string({column})"
    )


def format_csv_line(cells: str) -> str:
    """Return SQL that formats an array of strings as one CSV line."""
    needs_quotes = literal(r'[,"\s]')
    quoted_cell = """concat('"', replace(cell, '"', '""'), '"')"""
    return f"array_join(transform({cells}, cell -> IF(cell RLIKE {needs_quotes}, {quoted_cell}, cell)), ',')"


def write_csv(
    df: DataFrame, path: str, line_sep: str = "\n", compressed: bool = False
) -> None:
    """Write CSV files with headers to `path`, which must not already exist.

    If `compressed` is set, write `.csv.gz` files. `read_raw` supports both formats.
    """
    options = _DIALECT | (_GZIP if compressed else {})
    df.write.options(
        **options, maxRecordsPerFile=ROWS_PER_FILE, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).csv(path, header=True, lineSep=line_sep)


def land_raw(df: DataFrame, path: str) -> None:
    """Write a typed DataFrame to CSV as spreadsheet text, dropping unnamed columns and blank rows."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    exprs = {
        name: format_cell(f"_{index}", dtype)
        for index, (name, dtype) in enumerate(df.dtypes)
        if name
    }
    non_blank_df = positional_df.filter(
        " OR ".join(f"{expr} != ''" for expr in exprs.values())
    )
    write_csv(
        non_blank_df.selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
        ),
        path,
    )


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the CSV files in `{folder}/{table}` with the table's declared schema. Empty fields become null.

    The first file's header defines the column order and must include every column. A mismatched header
    in a later file, or a row with the wrong field count, fails the read instead of misaligning columns.
    In the targets sheet, whose header all athletes share, `targets` collects each row's non-null values
    from undeclared columns.
    """
    path = f"{folder}/{table}"
    options = {
        **READ_OPTIONS,
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = spark.read.options(**options).csv(path).columns
    df = spark.read.options(**options).schema(raw_schema(table, header)).csv(path)
    if "targets" in RAW_COLUMNS[table]:
        target_cols = [name for name in header if name not in RAW_COLUMNS[table]]
        structs = ", ".join(
            f"struct({literal(name)} AS heading, {quoted(name)} AS cell)"
            for name in target_cols
        )
        targets_expr = f"CAST(array({structs}) AS {RAW_COLUMNS[table]['targets']})"
        df = df.selectExpr(
            "*", f"filter({targets_expr}, target -> target.cell IS NOT NULL) AS targets"
        )
    require_columns(table, df.columns, path)
    return df.selectExpr(*RAW_COLUMNS[table])


def read_raw_folders(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several raw tables concurrently from one export directory."""
    return dict(
        map_concurrently(
            spark, lambda table: (table, read_raw(spark, folder, table)), tables
        )
    )
