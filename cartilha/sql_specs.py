"""Reference SQL implementations of the queries, used to verify their results with DuckDB.

Each package keeps them in its `sql` directory, one file per query or shared relation. They favor
obvious correctness over scalability and reference the source tables by name. A file's `-- uses:`
line lists the other files that it depends on.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent

_WHITESPACE_PATTERN = r"[\s\v\x1c-\x1f\x{85}\p{Z}]+"
_STRIP_SQL = (
    "regexp_replace(%(x)s, '^"
    + _WHITESPACE_PATTERN
    + "|"
    + _WHITESPACE_PATTERN
    + "$', '', 'g')"
)
_TARGET_CASES = [
    f"WHEN {year} THEN meta_alfabetizacao_{year}" for year in range(2024, 2031)
]
_TARGET_FOR_YEAR_SQL = f"CASE %(x)s {' '.join(_TARGET_CASES)} END"

# Macros for common SQL expressions. Each takes one or two plain column names.
_MACROS = {
    "state_key": f"upper({_STRIP_SQL})",
    "municipality_key": (
        f"(regexp_extract({_STRIP_SQL}, '^[+-]?')"
        f" || repeat('0', greatest(0, 7 - length({_STRIP_SQL})))"
        f" || regexp_replace({_STRIP_SQL}, '^[+-]', ''))"
    ),
    # Compare as a string, since DuckDB may evaluate `isnan` from Parquet statistics that omit NaN.
    "nan_to_null": "nullif(%(x)s::VARCHAR, 'nan')::DOUBLE",
    "rounded_percent": "(round_even(%(x)s / nullif(%(y)s, 0) * 100 * 100, 0) / 100)",
    # Compare whole rows as JSON strings, where NaN is easy to replace with null.
    "surplus_rows": """count(*) - count(DISTINCT replace(to_json(%(x)s), '":NaN', '":null'))""",
    "target_of": f"nullif(({_TARGET_FOR_YEAR_SQL})::VARCHAR, 'nan')::DOUBLE",
    "utc_time": "make_timestamp(epoch_us(%(x)s))",
    "utc_day": "make_timestamp(epoch_us(%(x)s))::DATE::VARCHAR",
}
_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(_MACROS)})\((?P<x>[\w.]+)(?:, (?P<y>[\w.]+))?\)"
)


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec with the given name exists."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def sql_spec(name: str) -> str:
    """Load the named SQL spec with its dependencies and macros expanded."""
    return expand_sql(_read_sql_file(name))


def expand_sql(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs and expand its macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql_file(name))
                    ctes[name] = _read_sql_file(name)

    collect_dependencies(statement)
    if ctes:
        definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        statement = f"WITH {definitions}\nSELECT * FROM (\n{statement})"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]] % match.groupdict(), statement
    )


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
