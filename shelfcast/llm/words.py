"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Utf8Buffer:
    """A batch of texts in one contiguous byte array, each padded with a space on both sides."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        self.bytes = np.frombuffer(padded.buffers()[2], np.uint8, self.offsets[-1])
        self._eight_bytes = np.ndarray(
            len(self.bytes), "<u8", np.pad(self.bytes, (0, 8)), strides=1
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read each byte range as a little-endian integer, truncated to its first eight bytes."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass
class HashedWords:
    """A 64-bit hash per word in a batch of texts. Text ``i`` spans ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedWords":
        """Split on ASCII whitespace and hash each word in eight-byte chunks."""
        utf8 = Utf8Buffer(texts)
        is_space = (utf8.bytes == 0x20) | ((utf8.bytes >= 0x09) & (utf8.bytes <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        hashes = mix64(utf8.read(starts, lengths)) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = utf8.read(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return cls(mix64(hashes), np.searchsorted(starts, utf8.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncated at the end of its text."""
        n_words = len(self.hashes)
        n_remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(n_words)
        padded = np.pad(self.hashes, (0, n))
        ngram_hashes = self.hashes.copy()
        for step in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            np.add(
                ngram_hashes,
                padded[step : step + n_words],
                out=ngram_hashes,
                where=n_remaining > step,
            )
        return mix64(ngram_hashes)


@dataclass
class CodedWords:
    """The dictionary-encoded words of a batch of texts, with offsets as in ``HashedWords``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "CodedWords":
        """Split on ASCII whitespace, dropping the empty tokens at either end of a text."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_array = tokens.flatten().dictionary_encode()
        codes = dict_array.indices.to_numpy()
        is_word = codes != pc.index(dict_array.dictionary, "").as_py()
        return cls(
            dict_array.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )
