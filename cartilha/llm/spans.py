"""Expressions over arrays of spans, each with a `start` and an exclusive `end` in code points."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.llm.tasks import evaluate_once, sanitize_text


def merge_spans(
    spans: Column, start_field: str = "start", end_field: str = "end"
) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.ifnull(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.ifnull(F.get(starts, i + 1) > pos, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    bounds = [
        F.sort_array(spans[start_field]).alias("starts"),
        F.sort_array(spans[end_field]).alias("ends"),
    ]
    return evaluate_once(F.struct(*bounds), merge_sorted_bounds)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def replace_spans(spans: Column, replacement: str) -> Column:
    """Replace each contiguous range that `spans` cover in `text`; no spans leaves it unchanged."""

    def replace_in_text(text: str, text_spans: list[dict]) -> str:
        segments, cursor = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in text_spans):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return replacement.join([*segments, text[cursor:]])

    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    has_spans = F.size(spans) > 0
    input_text = F.when(has_spans, sanitize_text()).otherwise("")
    replaced_text = F.arrow_udf(replace_in_batch, "string")(input_text, spans)
    return F.when(has_spans, replaced_text).otherwise(F.col("text"))
