"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.words import CodedWords

ID_BYTES = 4

_MAX_CACHE_ENTRIES = 150_000
_MAX_CACHED_WORD_LENGTH = 32
_STEMS_PER_BATCH = 256
# Splits a word into leading Latin or Cyrillic letters and a tail that is empty or starts with ASCII punctuation or a digit.
# İ is excluded from the letters because its lowercase form ends in a combining mark.
_STEM_AND_TAIL = (
    r"(?s)^(?:(?P<stem>[A-Za-zÀ-ÖØ-öø-įı-ɏА-я]+)(?P<tail>(?:[!-@].*)?)|(?P<other>.*))$"
)
_PROBE_WORDS = (
    "It's",
    "A",
    "Probe,",
    "of",
    "THE",
    "x12",
    "3",
    "ΟΔΟΣ",
    "e",
    "́é",
    "漢字",
    "Éte!?",
    "'s",
    "да...",
)


class Encoder:
    """Encodes each text as little-endian uint32 token ids, without adding special tokens.

    A tokenizer with an end-of-word suffix may ignore case and whitespace, and never merge letters with what follows.
    If probe texts confirm this, each text's ids are concatenated from those of its words' stems and tails, and a
    bounded cache of these avoids most of the work. Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {"": b""}

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probes = [
            space + space.join(_PROBE_WORDS) + space
            for space in (*" \t\n\v\f\r", " \n  ")
        ]
        self.goes_by_word = bool(suffix) and self._encode_by_word(
            pa.array(probes)
        ).to_pylist() == self._encode(probes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as one binary value. Null texts produce no tokens."""
        if self.goes_by_word:
            return self._encode_by_word(texts)
        return pa.array(self._encode(texts.fill_null("").to_pylist()), pa.binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = CodedWords.of(texts)
        stems, tails, others = pc.extract_regex(
            words.distinct, _STEM_AND_TAIL
        ).flatten()
        parts = (
            self._recall(pc.ascii_lower(stems), are_stems=True),
            self._recall(tails),
            self._recall(others),
        )
        ids = pc.binary_join_element_wise(*parts, b"").take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets.astype(np.int32), ids), b""
        )

    def _recall(self, parts: pa.Array, are_stems: bool = False) -> pa.Array:
        """Encode word parts through the cache. Frequent words appear early, so a full cache needs no eviction."""
        dict_array = parts.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._remembered.get, distinct)), pa.binary())
        misses = distinct[cached.is_null().to_numpy(zero_copy_only=False)].tolist()
        encoded = self._encode_stems(misses) if are_stems else self._encode(misses)
        cacheable = (
            pair
            for pair in zip(misses, encoded)
            if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        self._remembered.update(
            islice(cacheable, _MAX_CACHE_ENTRIES - len(self._remembered))
        )
        return pc.replace_with_mask(
            cached, cached.is_null(), pa.array(encoded, pa.binary())
        ).take(dict_array.indices)

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        """Encode each batch of stems as one text and split the ids at end-of-word tokens.

        Falls back to encoding the stems individually if the number of word ends differs from the number of stems.
        """
        encoded = []
        for start in range(0, len(stems), _STEMS_PER_BATCH):
            batch = stems[start : start + _STEMS_PER_BATCH]
            (ids,) = self._encode([" ".join(batch)])
            ends = (
                ID_BYTES
                * (np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1)
            ).tolist()
            encoded += (
                [ids[a:b] for a, b in pairwise([0, *ends])]
                if len(ends) == len(batch)
                else self._encode(batch)
            )
        return encoded

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
