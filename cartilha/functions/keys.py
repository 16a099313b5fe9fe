"""Normalize state and municipality codes for use as join keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MUNICIPALITY_KEY_WIDTH = 7

# All whitespace characters (the highest is U+3000). Spark's `trim` only removes plain spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def state_key(column: str) -> Column:
    """Trim and uppercase a state code, preserving nulls."""
    return F.expr(f"upper(btrim(string({quoted(column)}), '{WHITESPACE}'))")


def municipality_key(column: str, width: int = MUNICIPALITY_KEY_WIDTH) -> Column:
    """Trim a municipality code and zero-pad it to `width`, preserving nulls.

    Unlike plain `lpad`, this never truncates a longer code, which could make it match another
    municipality. A leading sign stays in front of the padding.
    """
    raw = f"string({quoted(column)})"
    trimmed = f"btrim({raw}, '{WHITESPACE}')"
    # Fast path: nearly all keys have the right width and a digit at each end, and checking for
    # that is cheaper than trimming.
    return F.expr(f"""
        CASE
            WHEN length({raw}) = {width} AND {raw} >= '0' AND {raw} < ':'
                AND substr({raw}, {width}) >= '0' AND substr({raw}, {width}) <= '9' THEN {raw}
            WHEN length({trimmed}) >= {width} THEN {trimmed}
            WHEN substr({trimmed}, 1, 1) IN ('+', '-')
                THEN substr({trimmed}, 1, 1) || lpad(substr({trimmed}, 2), {width - 1}, '0')
            ELSE lpad({trimmed}, {width}, '0')
        END
    """)


# Maps each geographic key column name to its normalizer.
KEY_NORMALIZERS = {
    "id_municipio": municipality_key,
    "sigla_uf": state_key,
    "uf_sigla": state_key,
}


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that together form a fixed-size row fingerprint.

    Across a trillion distinct rows, the probability of any collision is about 1 in 10^15.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_args = ", ".join(f"isnull({name}), {name}" for name in map(quoted, columns))
    return [F.expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2)]
