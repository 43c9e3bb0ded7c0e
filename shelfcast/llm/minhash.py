"""Executor-side near-duplicate detection: circulant MinHash banding and exact verification within each tile."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.batches import (
    split_batches,
    to_list_array,
    run_start_mask,
    align_batches_to_groups,
)
from shelfcast.llm.corpus import KEY, KEY_TYPE
from shelfcast.llm.words import HashedWords, mix64

SKETCHES_SCHEMA = f"id bigint, {KEY} {KEY_TYPE}, n_shingles bigint, digest binary, buckets array<bigint>"
EDGES_SCHEMA = f"one {KEY_TYPE}, other {KEY_TYPE}"

# Shingle hashes are reduced to this range for signatures only; verification uses the full 64-bit hashes.
_UNIVERSE_SIZE = 1 << 20
_ITEMS_PER_BATCH = 512
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Each text is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing; a shorter text is
    a single shingle. A pair with Jaccard similarity ``s`` is missed with probability ``(1 - s**band_rows) ** n_bands``.
    With the defaults, this false negative rate is 5 in a million at 0.8 and 6 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_rows) < 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words, n_bands and band_rows positive"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = HashedWords.of(pc.ascii_lower(texts))
        grams = words.grams(self.shingle_words)
        counts = words.counts
        ends = words.offsets[:-1] + np.maximum(
            counts - self.shingle_words + 1, np.minimum(counts, 1)
        )
        sorted_shingles = (
            np.sort(grams[start:end])
            for start, end in zip(words.offsets.tolist(), ends.tolist())
        )
        return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Generate the two permutations of C-MinHash (Li and Li, ICML 2022).

        The first is the initial permutation of the items. The second is returned as a table whose column ``k`` is
        that permutation circularly shifted by ``k``. The table is a view in which each item's row is contiguous.
        """
        rng = np.random.default_rng(self.seed)
        n_shifts = self.n_bands * self.band_rows
        initial_perm, circulant_perm = (
            rng.permutation(np.arange(_UNIVERSE_SIZE, dtype=np.int32)) for _ in range(2)
        )
        return initial_perm, sliding_window_view(
            np.concatenate([circulant_perm, circulant_perm[: n_shifts - 1]]), n_shifts
        )

    def sketches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size and digest of each text's shingle set, and the LSH bucket of each band of its signature."""
        initial_perm, shifted_perms = self.permutations()
        position_salts = np.arange(shifted_perms.shape[1], dtype=np.uint64) << 32
        for batch in split_batches(batches):
            sets = self.shingle_sets(batch["text"])
            salted_hashes = mix64(
                signatures(sets, initial_perm, shifted_perms).astype(np.uint64)
                | position_salts
            )
            buckets = (
                salted_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    KEY: batch[KEY],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "buckets": to_list_array(buckets, np.full(len(sets), self.n_bands)),
                }
            )

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a spanning forest connecting the similar texts in each tile. Input must be sorted by ``tile``."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        for batch in align_batches_to_groups(batches, "tile", min_rows=64):
            sets, roots = self.shingle_sets(batch["text"]), np.arange(len(batch))
            tile_starts = np.flatnonzero(
                run_start_mask(batch["tile"].to_numpy())
            ).tolist()
            for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)]):
                sizes = np.array([len(s) for s in sets[start:end]])
                intersection = _pairwise_intersection_sizes(sets[start:end])
                union = sizes[:, None] + sizes - intersection
                roots[start:end] = start + _label_components(
                    intersection * denominator >= union * numerator
                )
            non_roots = np.flatnonzero(roots < np.arange(len(batch)))
            yield pa.record_batch(
                {
                    "one": batch[KEY].take(non_roots),
                    "other": batch[KEY].take(roots[non_roots]),
                }
            )


def signatures(
    sets: list[np.ndarray], initial_perm: np.ndarray, shifted_perms: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash signature: the minimum value of its items under each shifted permutation."""
    min_hashes = np.full((len(sets), shifted_perms.shape[1]), _UNIVERSE_SIZE, np.int32)
    for signature, shingles in zip(min_hashes, sets):
        items = initial_perm[shingles.view(np.int64) & (_UNIVERSE_SIZE - 1)]
        for start in range(0, len(items), _ITEMS_PER_BATCH):
            np.minimum(
                signature,
                shifted_perms[items[start : start + _ITEMS_PER_BATCH]].min(axis=0),
                out=signature,
            )
    return min_hashes


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = set_ids[is_shared]
    column_ids = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = column_ids.max(initial=-1) + 1
    width = max(1, min(n_columns, _CELLS_PER_BATCH // len(sets)))
    for start in range(0, n_columns, width):
        chunk = slice(*np.searchsorted(column_ids, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
