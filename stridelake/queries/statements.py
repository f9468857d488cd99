"""Reference queries in DuckDB SQL that define each job's expected output for tests.

The queries favour clarity over performance, so they use brute-force joins and searches. Each file in
`sql/` is a single SELECT over the raw tables and other files, which it references by name as tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# SQL templates for the `$name(cell)` macros that parse spreadsheet cells.
_CELL_PARSERS = {
    "number": r"""CASE WHEN regexp_full_match(trim(CELL, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(CELL AS DOUBLE)) THEN TRY_CAST(CELL AS DOUBLE) END""",
    "date": r"""CASE WHEN regexp_full_match(trim(CELL, ' '), '(?s)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}([T ].*)?')
        AND trim(CELL, ' ') NOT LIKE '0000%'
        THEN TRY_CAST(replace(regexp_extract(CELL, '[0-9/-]+'), '/', '-') AS DATE) END""",
    "pace": r"""CASE WHEN regexp_full_match(trim(CELL, ' '), '[0-9]{1,7}(\.[0-9]{1,2})?')
        THEN CAST(TRY_CAST(CELL AS DECIMAL(12, 2)) * 100 - floor(TRY_CAST(CELL AS DECIMAL(12, 2))) * 40 AS INT) END""",
}


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for the given job."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a job's reference query, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency not in ctes and has_statement(dependency):
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\$(\w+)\(([\w.]+)\)",
            lambda m: _CELL_PARSERS[m[1]].replace("CELL", m[2]),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
