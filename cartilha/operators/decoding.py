"""Lookups that map codes to labels and add location names.

Both match on raw, uncleaned strings: they are case- and whitespace-sensitive and never match null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.keys import quoted
from cartilha.operators.grouping import distinct
from cartilha.operators.joins import coalesce_if_tiny, lookup
from cartilha.operators.small import nested_literal

# Up to this many dictionary rows are inlined in the plan as literals. Above that, joins are used.
MAX_INLINE_ENTRIES = 200


def dictionary_slice(dictionary: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return the dictionary's codes (`chave`) and labels (`valor`) for one column of a table."""
    return _dictionary_entries(dictionary, table_name, [column]).drop("nome_coluna")


def decode(
    df: DataFrame, dictionary: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Replace the codes in `columns` with their labels.

    An unknown code becomes null. A code with multiple dictionary entries yields one row per entry.
    """
    codebooks = _small_codebooks(dictionary, table_name, columns)
    if codebooks is None:
        return _decode_by_joins(df, dictionary, table_name, columns)
    for column, labels_by_code in codebooks.items():
        df = df.withColumn(column, _map_codes(column, labels_by_code, "string"))
    return df


def decode_distinct(
    df: DataFrame,
    dictionary: DataFrame,
    table_name: str,
    columns: Sequence[str],
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows of `decode`, at about half the cost of deduplicating afterwards.

    Deduplication hashes and shuffles whole rows, so each row's labels are bit-packed into one long
    for that step and unpacked afterwards. See `sum_by` for `sample_source`.
    """
    codebooks = _small_codebooks(dictionary, table_name, columns)
    # Index 0 is reserved for null labels, which includes unknown codes.
    labels = {
        column: [
            None,
            *sorted({x for values in codes.values() for x in values if x is not None}),
        ]
        for column, codes in (codebooks or {}).items()
    }
    bit_width = max(map(len, labels.values()), default=1).bit_length()
    if codebooks is None or bit_width * len(columns) > 63:
        return distinct(
            _decode_by_joins(df, dictionary, table_name, columns), sample_source
        )

    indexed, bit_fields, unpacked_cols = df, [], {}
    for position, (column, column_labels) in enumerate(labels.items()):
        codes, shift = codebooks[column], bit_width * position
        indices = {
            code: sorted(set(map(column_labels.index, values)))
            for code, values in codes.items()
        }
        indexed = indexed.withColumn(column, _map_codes(column, indices, "long"))
        bit_fields.append(f"shiftleft(zeroifnull({quoted(column)}), {shift})")
        label_index = F.expr(f"int(shiftright(_labels, {shift}) % {2**bit_width})")
        unpacked_cols[column] = F.get(
            nested_literal(column_labels, "array<string>"), label_index
        )
    packed = indexed.withColumn("_labels", F.expr(" + ".join(bit_fields))).drop(
        *columns
    )
    return (
        distinct(packed, sample_source)
        .withColumns(unpacked_cols)
        .selectExpr(*map(quoted, df.columns))
    )


def add_names(
    df: DataFrame, directory: DataFrame, key: str, directory_key: str
) -> DataFrame:
    """Look up each location's name in `directory` and insert it after `key` as `<key>_nome`.

    An unmatched key gets a null name. A key with multiple distinct names yields one row per name.
    """
    name_column = f"{key}_nome"
    names = (
        coalesce_if_tiny(directory.select(directory_key, "nome"))
        .distinct()
        .toDF(key, name_column)
    )
    columns = list(df.columns)
    columns.insert(columns.index(key) + 1, name_column)
    return lookup(df, names, [key]).selectExpr(*map(quoted, columns))


def _dictionary_entries(
    dictionary: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    condition = (F.col("id_tabela") == table_name) & F.col("nome_coluna").isin(*columns)
    return dictionary.filter(condition).select("nome_coluna", "chave", "valor")


def _small_codebooks(
    dictionary: DataFrame, table_name: str, columns: Sequence[str]
) -> dict[str, dict[str, list]] | None:
    """Collect a code-to-labels mapping per column, or return None if too large to inline."""
    entries = _dictionary_entries(dictionary, table_name, columns).take(
        MAX_INLINE_ENTRIES + 1
    )
    if len(entries) > MAX_INLINE_ENTRIES:
        return None
    codebooks = {column: {} for column in columns}
    for column, code, label in entries:
        if code is not None:
            codebooks[column].setdefault(code, []).append(label)
    return codebooks


def _map_codes(column: str, values_by_code: dict[str, list], value_type: str) -> Column:
    """Map each code to its value, or null if unknown. Explode only if a code has several values."""
    codebook = nested_literal(values_by_code, f"map<string, array<{value_type}>>")
    matches = F.try_element_at(codebook, F.expr(f"string({quoted(column)})"))
    if any(len(values) > 1 for values in values_by_code.values()):
        return F.explode_outer(matches)
    return F.get(matches, 0)


def _decode_by_joins(
    df: DataFrame, dictionary: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    label_cols = {
        column: f"_label_{position}" for position, column in enumerate(columns)
    }
    decoded = df
    for column, label_col in label_cols.items():
        codes = dictionary_slice(dictionary, table_name, column).toDF(column, label_col)
        decoded = lookup(decoded, codes, [column])
    output_cols = [quoted(label_cols.get(name, name)) for name in df.columns]
    return decoded.select(*output_cols).toDF(*df.columns)
