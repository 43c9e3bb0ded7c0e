"""Hash-based deduplication of paragraphs, lines and clauses."""

import re
import string
import unicodedata
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import (
    KEY,
    select_keyed_texts,
    find_duplicate_occurrences,
    limit_batches,
)
from shelfcast.llm.spans import remove_spans, merge_spans
from shelfcast.sources.scratch import materialize

# Unit separators. Blank lines belong to the preceding unit. A clause ends at a line break, or at a punctuation
# mark with no other in the preceding 16 characters, so its boundary does not depend on any earlier text.
_LINE_END = r"\n(?:[^\S\n]*+\n)*+"
_CLAUSE_PUNCTUATION = ".!?,;:。！？，"
SEPARATORS = {
    "paragraph": re.compile(r"\n(?:[^\S\n]*+\n)++"),
    "line": re.compile(_LINE_END),
    "clause": re.compile(
        rf"[{_CLAUSE_PUNCTUATION}](?<=[^{_CLAUSE_PUNCTUATION}\n]{{16}}.)(?:[^\w\s]*+\s++|(?<![ -~]))|{_LINE_END}"
    ),
}
_IGNORED_CHARS = (string.punctuation + " \t\v\f\r").encode()
# Prevents a clause's hash from colliding with that of a whole line with the same words.
_CLAUSE_HASH_PREFIX = b"\n"


def remove_repeated_units(
    docs: DataFrame,
    *,
    unit: str = "clause",
    min_words: int = 25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by ``"paragraph"``, ``"line"`` or ``"clause"``, keeping the first occurrence of each unit.

    Clauses are lines split further at punctuation. Unlike whole lines, they also detect a passage pasted into the
    middle of a line. Units are compared by a 64-bit hash of their normalised form (see ``normalise_lines``).
    Occurrences are ordered by document id, then by position in the document.

    Duplicate paragraphs and lines are removed regardless of length, and ``"clause"`` removes everything ``"line"``
    does. Punctuation-only paragraphs and lines are compared as written, and blank ones never count as duplicates.
    Duplicate clauses within a new line are removed only if their consecutive run has at least ``min_words`` words,
    which preserves phrases that recur by chance.

    Every row is returned with its remaining text, ``removed_spans`` (code point offsets in the original, end
    exclusive) and ``n_removed_chars``, overwriting input columns of the same name. Null and empty texts are
    unchanged, and long texts are searched in full. Null ids sort last, and ties on id are broken by a hash of the
    text. Identical rows count as one document and are not deduplicated against each other. Empty input produces
    empty output.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(SEPARATORS)}")
    limit_batches(docs.sparkSession)
    include_clauses = unit == "clause"
    separator = SEPARATORS["line" if include_clauses else unit]

    def compute_hashes(text: str) -> list[int | None]:
        """Return the hashes of the text's whole lines or paragraphs, followed by those of its clauses."""
        clause_hashes = (
            _hash_clauses(SEPARATORS["clause"].split(text)) if include_clauses else []
        )
        return _hash_units(separator.split(text)) + clause_hashes

    def compute_spans(
        text: str, unit_ranges: list[dict[str, int]]
    ) -> list[tuple[int, int]]:
        unit_spans = _unit_spans(separator, text)
        indices = [unit_range["first"] for unit_range in unit_ranges]
        spans = unit_spans + (
            _unit_spans(SEPARATORS["clause"], text) if include_clauses else []
        )
        runs = merge_spans(spans[i] for i in indices)
        long_runs = [
            (start, end)
            for start, end in runs
            if len(text[start:end].split(None, min_words)) >= min_words
        ]
        return merge_spans(
            [*long_runs, *(spans[i] for i in indices if i < len(unit_spans))]
        )

    @F.arrow_udf("array<bigint>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        unsigned_hashes = [
            compute_hashes(text) if text else [] for text in texts.to_pylist()
        ]
        return pa.array(unsigned_hashes, pa.list_(pa.uint64())).view(
            pa.list_(pa.int64())
        )

    hashed = materialize(
        select_keyed_texts(docs, id_col, text_col).select(
            KEY, hash_texts("text").alias("digests")
        )
    )
    units = hashed.select(KEY, F.posexplode("digests").alias("first", "digest")).filter(
        F.isnotnull("digest")
    )
    duplicates = find_duplicate_occurrences(units, ["digest"], "first").withColumn(
        "end", F.col("first") + 1
    )
    return remove_spans(
        docs, duplicates, compute_spans, id_col=id_col, text_col=text_col
    )


def normalise_lines(lines: str) -> list[bytes]:
    """Return each line as UTF-8, NFKC-normalised, case-folded and stripped of whitespace and ASCII punctuation."""
    return (
        unicodedata.normalize("NFKC", lines)
        .casefold()
        .encode()
        .translate(None, _IGNORED_CHARS)
        .split(b"\n")
    )


def _unit_spans(separator: re.Pattern[str], text: str) -> list[tuple[int, int]]:
    return list(
        pairwise([0, *(match.end() for match in separator.finditer(text)), len(text)])
    )


def _hash_units(units: list[str]) -> list[int | None]:
    keys = (
        normalised or "".join(unit.split()).encode()
        for unit, normalised in zip(units, _normalise_units(units))
    )
    return [xxhash.xxh3_64_intdigest(key) if key else None for key in keys]


def _hash_clauses(clauses: list[str]) -> list[int]:
    return [
        xxhash.xxh3_64_intdigest(_CLAUSE_HASH_PREFIX + normalised)
        for normalised in _normalise_units(clauses)
    ]


def _normalise_units(units: list[str]) -> list[bytes]:
    """Normalise all units in one call, one per line, which is several times faster than a call per unit."""
    return normalise_lines("\n".join([unit.replace("\n", " ") for unit in units]))
