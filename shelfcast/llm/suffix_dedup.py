"""Substring deduplication with a sparse suffix array.

A *window* is ``min_words`` consecutive words, and its *minimiser* is the *seed* (an n-gram of ``seed_words``
words) with the lowest hash in it. Equal windows have the same minimiser, so only suffixes that start at a
minimiser are needed, about one in twenty (Grabowski and Raniszewski, SPIRE 2015). Suffixes with a unique seed
are filtered out before their words are fetched. The rest are bucketed by seed and sorted; comparing adjacent
suffixes extends each match to the right, and the words before the seed extend it to the left.

Frequent seeds are salted across several buckets to limit skew. Each bucket emits its first occurrence of every
window, and a final aggregation finds the earliest of those, so the result does not depend on the bucketing.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    split_batches,
    to_padded_matrix,
    to_list_array,
    concat_ranges,
    run_start_mask,
    align_batches_to_groups,
)
from shelfcast.llm.corpus import (
    KEY,
    KEY_TYPE,
    join_results,
    select_keyed_texts,
    find_duplicate_occurrences,
    limit_batches,
)
from shelfcast.llm.expressions import WORD
from shelfcast.llm.spans import remove_units
from shelfcast.llm.words import GOLDEN_RATIO_64, HashedWords, mix64
from shelfcast.sources.scratch import materialize

# A minimiser covers the windows within the word range [position - n_before, position + n_from).
_MINIMISERS_SCHEMA = (
    f"{KEY} {KEY_TYPE}, seed bigint, position int, n_before smallint, n_from smallint"
)
_SUFFIXES_SCHEMA = f"{KEY} {KEY_TYPE}, bucket bigint, is_split boolean, position int, before array<int>, suffix array<int>"
# A range with digests is a window's first occurrence in its bucket: a duplicate only if another bucket has an earlier one.
_RANGES_SCHEMA = (
    f"{KEY} {KEY_TYPE}, first int, end int, digest_before bigint, digest_from bigint"
)
_SUFFIXES_PER_BATCH = 8192


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    seed_words: int = 12,
    bucket_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` or more words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position, so the first one is kept unless it overlaps its own
    duplicate. Words must match exactly, but the whitespace between them may differ. Each word is removed with its
    trailing whitespace. ``seed_words`` and ``bucket_size`` affect only performance.

    Every row is returned with the remaining text, ``removed_spans`` (code point offsets into the original, end
    exclusive) and ``n_removed_chars``, which overwrite input columns of those names. Null, empty and short texts
    are unchanged, and long texts are searched in full. Null ids sort last, and rows that share an id are ordered
    by a hash of their text. Duplicate rows count as one document and are not deduplicated against each other.
    Empty input gives empty output.
    """
    if not 1 <= seed_words <= min_words < 2**15:
        raise ValueError(
            "seed_words must be from 1 to min_words, and min_words below 32768"
        )
    limit_batches(docs.sparkSession)
    sampler = _MinimiserSampler(min_words, seed_words)
    texts = select_keyed_texts(docs, id_col, text_col)

    minimisers = materialize(texts.mapInArrow(sampler.minimisers, _MINIMISERS_SCHEMA))
    repeated_seeds = materialize(
        minimisers.groupBy("seed").count().filter("count > 1")
    ).hint("shuffle_hash")
    n_buckets = F.ceil(F.col("count") / bucket_size)
    bucket = F.xxhash64("seed", F.pmod(F.xxhash64(KEY, "position"), n_buckets))
    request = F.struct(
        bucket.alias("bucket"),
        (n_buckets > 1).alias("is_split"),
        "position",
        "n_before",
        "n_from",
    )
    requests = (
        minimisers.join(repeated_seeds, "seed")
        .groupBy(KEY)
        .agg(F.collect_set(request).alias("requests"))
    )

    suffixes = join_results(texts, F.col(KEY), requests, "inner").mapInArrow(
        _fetch_suffixes, _SUFFIXES_SCHEMA
    )
    suffix_array = suffixes.repartition("bucket").sortWithinPartitions(
        "bucket", "suffix"
    )
    ranges = materialize(suffix_array.mapInArrow(sampler.matches, _RANGES_SCHEMA))

    within_buckets = ranges.filter(F.isnull("digest_from"))
    across_buckets = find_duplicate_occurrences(
        ranges.dropna(), ["digest_before", "digest_from"], "first"
    )
    return remove_units(
        docs,
        within_buckets.unionByName(across_buckets),
        _word_starts,
        id_col=id_col,
        text_col=text_col,
    )


@dataclass(frozen=True)
class _MinimiserSampler:
    """The two ``mapInArrow`` steps that depend on the window and seed lengths."""

    min_words: int
    seed_words: int

    @property
    def seeds_per_window(self) -> int:
        return self.min_words - self.seed_words + 1

    def minimisers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per run of windows with the same minimiser. Ties go to the leftmost seed."""
        for batch in split_batches(batches):
            words = HashedWords.of(batch["text"])
            seeds = words.grams(self.seed_words)
            windows = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - self.min_words + 1, 0)
            )
            argmins = _sliding_argmin(seeds, self.seeds_per_window)[windows]
            is_first = run_start_mask(argmins)
            seed_idx = argmins[is_first]
            first = windows[is_first]
            last = windows[np.roll(is_first, -1)]
            row = np.searchsorted(words.offsets, seed_idx, "right") - 1
            yield pa.record_batch(
                {
                    KEY: batch[KEY].take(row),
                    "seed": seeds[seed_idx].view(np.int64),
                    "position": (seed_idx - words.offsets[row]).astype(np.int32),
                    "n_before": (seed_idx - first).astype(np.int16),
                    "n_from": (last + self.min_words - seed_idx).astype(np.int16),
                }
            )

    def matches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate range around each sorted suffix, and the candidate windows to check across buckets."""
        for batch in align_batches_to_groups(batches, "bucket", _SUFFIXES_PER_BATCH):
            yield pa.concat_batches(list(self._extend(batch)))

    def _extend(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        suffix, n_from = to_padded_matrix(batch["suffix"], self.min_words)
        before, n_before = to_padded_matrix(batch["before"], self.seeds_per_window)
        position = batch["position"].to_numpy()
        is_split = batch["is_split"].to_numpy(zero_copy_only=False)
        lcp = _common_prefix_lengths(suffix, n_from)
        rank = _rank_in_corpus_order(batch[KEY], position)
        digests_from = mix64(
            suffix.astype(np.uint64) * GOLDEN_RATIO_64
            + np.arange(self.min_words, dtype=np.uint64)
        ).cumsum(1)

        first = position.copy()
        end = position.copy()
        digest_before = np.zeros(len(batch), np.uint64)
        for n_left in range(self.seeds_per_window):
            n_right = self.min_words - n_left
            # Suffixes sharing a prefix of n_right words are adjacent. Those that also match on the left are equal windows.
            interval = np.cumsum(lcp < n_right)
            rows = np.flatnonzero((n_before >= n_left) & (n_from >= n_right))
            rows = rows[np.lexsort((rank[rows], digest_before[rows], interval[rows]))]
            is_earliest = run_start_mask(interval[rows], digest_before[rows])
            duplicates = rows[
                rank[rows] > rank[rows[is_earliest]][np.cumsum(is_earliest) - 1]
            ]
            first[duplicates] = position[duplicates] - n_left
            end[duplicates] = np.maximum(
                end[duplicates], position[duplicates] + n_right
            )

            candidates = rows[is_earliest & is_split[rows]]
            digests = digest_before[candidates], digests_from[candidates, n_right - 1]
            yield _build_ranges_batch(
                batch, candidates, position - n_left, position + n_right, digests
            )
            digest_before = mix64(
                digest_before + GOLDEN_RATIO_64 + before[:, n_left].astype(np.uint64)
            )
        yield _build_ranges_batch(batch, np.flatnonzero(end > first), first, end)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _fetch_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each requested position's suffix and reversed left context as word hashes, limited to its windows."""
    for batch in split_batches(batches):
        words, requests = HashedWords.of(batch["text"]), batch["requests"].flatten()
        row = np.repeat(
            np.arange(len(batch)), batch["requests"].value_lengths().to_numpy()
        )
        position, n_before, n_from = (
            requests.field(name).to_numpy()
            for name in ("position", "n_before", "n_from")
        )
        seed_idx = words.offsets[row] + position
        symbols = words.hashes.astype(np.int32)
        yield pa.record_batch(
            {
                KEY: batch[KEY].take(row),
                **{
                    name: requests.field(name)
                    for name in ("bucket", "is_split", "position")
                },
                "before": to_list_array(
                    symbols[np.repeat(seed_idx, n_before) - concat_ranges(1, n_before)],
                    n_before,
                ),
                "suffix": to_list_array(
                    symbols[concat_ranges(seed_idx, n_from)], n_from
                ),
            }
        )


def _common_prefix_lengths(suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading words each suffix shares with the previous one."""
    n_equal = np.logical_and.accumulate(suffixes[1:] == suffixes[:-1], axis=1).sum(
        axis=1
    )
    return np.concatenate(
        [[0], np.minimum.reduce([n_equal, lengths[1:], lengths[:-1]])]
    )


def _rank_in_corpus_order(keys: pa.StructArray, position: np.ndarray) -> np.ndarray:
    """Return dense ranks by document and position. The same position in duplicate rows gets the same rank."""
    columns = (position, keys.field("tag").to_numpy(), keys.field("id").to_numpy())
    order = np.lexsort(columns)
    rank = np.empty_like(order)
    rank[order] = np.cumsum(run_start_mask(*(column[order] for column in columns)))
    return rank


def _build_ranges_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
    digests: tuple[np.ndarray, ...] = (),
) -> pa.RecordBatch:
    signed_digests = [digest.view(np.int64) for digest in digests] or [
        pa.nulls(len(rows), pa.int64())
    ] * 2
    names = [KEY, "first", "end", "digest_before", "digest_from"]
    return pa.record_batch(
        [batch[KEY].take(rows), first[rows], end[rows], *signed_digests], names=names
    )


def _word_starts(text: str) -> list[int]:
    return [word.start() for word in re.finditer(WORD, text)]
