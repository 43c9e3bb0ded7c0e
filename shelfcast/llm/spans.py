"""Remove duplicate spans from texts and record their offsets."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import (
    KEY,
    join_results,
    document_key,
    unique_column_name,
    expand_struct,
)

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ADDED_COLUMNS_SCHEMA = (
    "removed_spans array<struct<start: bigint, end: bigint>>, n_removed_chars bigint"
)


def remove_units(
    docs: DataFrame,
    duplicates: DataFrame,
    unit_starts_fn: Callable[[str], list[int]],
    *,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Remove the unit ranges ``[first, end)`` that ``duplicates`` lists for each document ``key``.

    Units, such as words or lines, are indexed from 0. Each starts at the offset returned by ``unit_starts_fn`` and
    extends to the next unit. Adjacent ranges are merged. Adds the same columns as ``remove_spans``.
    """

    def compute_spans(
        text: str, unit_ranges: list[dict[str, int]]
    ) -> list[tuple[int, int]]:
        bounds = [*unit_starts_fn(text), len(text)]
        return merge_spans(
            (bounds[unit_range["first"]], bounds[unit_range["end"]])
            for unit_range in unit_ranges
        )

    return remove_spans(
        docs, duplicates, compute_spans, id_col=id_col, text_col=text_col
    )


def remove_spans(
    docs: DataFrame,
    duplicates: DataFrame,
    spans_fn: Callable[[str, list[dict[str, int]]], list[tuple[int, int]]],
    *,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Remove the sorted, disjoint spans that ``spans_fn`` computes from each text and its ranges in ``duplicates``.

    Adds ``removed_spans`` (half-open code point ranges in the original text) and ``n_removed_chars``.
    """

    @F.arrow_udf(f"`{text_col}` string, {_ADDED_COLUMNS_SCHEMA}")
    def strip_duplicates(texts: pa.Array, unit_ranges: pa.Array) -> pa.Array:
        cleaned = texts.to_pylist()
        removed = [[]] * len(texts)
        for row, row_ranges in enumerate(unit_ranges):
            if row_ranges.is_valid:
                removed[row] = spans_fn(cleaned[row], row_ranges.as_py())
                cleaned[row] = _strip_spans(cleaned[row], removed[row])
        n_removed = [sum(end - start for start, end in spans) for spans in removed]
        fields = [
            pa.array(cleaned, texts.type),
            pa.array(removed, _SPANS_TYPE),
            pa.array(n_removed, pa.int64()),
        ]
        return pa.StructArray.from_arrays(
            fields, [text_col, "removed_spans", "n_removed_chars"]
        )

    ranges_col = unique_column_name(docs, "stretches")
    ranges_by_doc = duplicates.groupBy(KEY).agg(
        F.collect_set(F.struct("first", "end")).alias(ranges_col)
    )
    joined = join_results(docs, document_key(id_col, text_col), ranges_by_doc)
    return expand_struct(joined, strip_duplicates(text_col, ranges_col)).drop(
        ranges_col
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _strip_spans(text: str, spans: list[tuple[int, int]]) -> str:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
