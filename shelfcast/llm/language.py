"""Word-level language identification, with support for mixed-language texts.

A conditional random field (CRF) scores each word by its byte n-grams, prefixes, suffixes and lexicon membership,
and learns the probability of a language switch between adjacent words. Corpora label documents rather than
words, so the CRF is trained on synthetic sequences that concatenate excerpts of documents with different labels.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    to_list_array,
    concat_ranges,
    run_start_mask,
    iter_slices,
)
from shelfcast.llm.corpus import limit_batches, expand_struct
from shelfcast.llm.crf import ChainModel, Features
from shelfcast.llm.expressions import nested_literal, let, split_words
from shelfcast.llm.words import GOLDEN_RATIO_64, CodedWords, Utf8Buffer

UNDETERMINED = "und"
# The model has one row of weights per language and is sent to every executor, so the language count is capped.
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_FEATURE_BITS = 17
_GRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (3, 4, 5, 6)
_MIN_LEXICON_COUNT = 3
_EXCERPTS_PER_SEQUENCE = 3
# Task memory scales with words times languages, so the slice size is this value divided by the number of languages.
_SLICE_BYTES = 5 << 20

_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"


@dataclass
class LanguageModel:
    """A trained model: its languages, its lexicon words with a class ID per combination of lexicons, and the CRF."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_classes: np.ndarray
    chain: ChainModel | None = None

    @classmethod
    def fit(cls, excerpts: Sequence[tuple[str, str]], seed: int = 0) -> "LanguageModel":
        """Train on ``(language, excerpt)`` pairs. With no training data, the model labels every text undetermined."""
        excerpts = sorted(excerpts) or [(UNDETERMINED, UNDETERMINED)]
        excerpt_langs, texts = zip(
            *(
                excerpts[i]
                for i in np.random.default_rng(seed).permutation(len(excerpts))
            )
        )
        languages = sorted(set(excerpt_langs))
        words = CodedWords.of(pa.array(texts, pa.string()))
        labels = np.repeat(
            [languages.index(lang) for lang in excerpt_langs], np.diff(words.offsets)
        )

        model = cls(
            languages,
            *_build_lexicons(
                _normalise_words(words.distinct).take(words.codes).to_pylist(),
                labels.tolist(),
            ),
        )
        is_start = np.isin(
            np.arange(len(labels)), words.offsets[::_EXCERPTS_PER_SEQUENCE]
        )
        features = model._features(_normalise_words(words.distinct))
        shape = (len(languages), 1 << _FEATURE_BITS)
        model.chain = ChainModel.fit(
            features, words.codes, is_start, labels, shape=shape
        )
        return model

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output fields of ``identify_languages`` for a batch of texts."""
        words = CodedWords.of(texts)
        terms = _normalise_words(words.distinct)
        row_ids = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        marginals = self.chain.marginals(
            self._features(terms), words.codes, run_start_mask(row_ids)
        )

        has_letter = terms.is_valid().to_numpy(zero_copy_only=False)[words.codes]
        votes = np.array(
            [
                np.bincount(row_ids, probs * has_letter, len(texts))
                for probs in marginals
            ],
            float,
        )
        n_votes = votes.sum(axis=0)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        lang_pred = lang_names.take(
            np.where(n_votes > 0, votes.argmax(axis=0), len(self.languages))
        )
        is_known = pc.not_equal(lang_pred, UNDETERMINED).to_numpy(zero_copy_only=False)
        score = np.divide(
            votes.max(axis=0), n_votes, out=np.zeros(len(texts)), where=is_known
        ).round(4)

        labels = marginals.argmax(axis=0)
        starts = np.flatnonzero(run_start_mask(row_ids, labels))
        starts, lengths = [
            values[is_known[row_ids[starts]]]
            for values in (starts, np.diff(starts, append=len(row_ids)))
        ]
        fields = [
            lang_names.take(labels[starts]),
            starts - words.offsets[row_ids[starts]],
            lengths,
        ]
        runs = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
        segments = to_list_array(
            runs, np.bincount(row_ids[starts], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [lang_pred, score, segments], ["lang_pred", "score", "segments"]
        )

    def _features(self, terms: pa.Array) -> Features:
        """Hash the features of each space-padded term. Null terms have none, so their neighbours determine their label."""
        term_ids = np.flatnonzero(terms.is_valid().to_numpy(zero_copy_only=False))
        valid_terms = terms.drop_null()
        utf8 = Utf8Buffer(valid_terms)
        starts = utf8.offsets[:-1]
        ends = utf8.offsets[1:]
        lengths = np.diff(utf8.offsets)
        lexicon_indices = (
            pc.index_in(valid_terms, self.lexicon)
            .fill_null(len(self.lexicon))
            .to_numpy()
        )

        feature_groups = [(self.lexicon_classes[lexicon_indices], term_ids)]
        for n in _GRAM_BYTES:
            feature_groups.append(
                (
                    utf8.read(concat_ranges(starts, lengths - n + 1), n),
                    np.repeat(term_ids, lengths - n + 1),
                )
            )
        for n in _AFFIX_BYTES:
            affix_len = np.minimum(n + 1, lengths)
            feature_groups += [
                (utf8.read(starts, affix_len), term_ids),
                (utf8.read(ends - affix_len, affix_len), term_ids),
            ]
        ids = [
            ((values << 4 | kind) * GOLDEN_RATIO_64) >> (64 - _FEATURE_BITS)
            for kind, (values, _) in enumerate(feature_groups)
        ]
        feature_term_ids = np.concatenate(
            [group_term_ids for _, group_term_ids in feature_groups]
        )
        return Features(
            np.concatenate(ids).view(np.int64), feature_term_ids, len(terms)
        )


def train_language_model(
    labelled: DataFrame,
    *,
    docs_per_language: int = 1000,
    excerpt_words: int = 24,
    seed: int = 0,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train on a bounded sample of at most ``docs_per_language`` texts per language and ``excerpt_words`` per text.

    A seeded hash of the text selects the documents and excerpt offsets, so duplicates count once and the result
    is independent of partitioning. Rows with a null language or no letters are ignored.
    """
    rows = labelled.select(F.col(lang_col).cast("string"), text_col).toDF(
        "lang", "text"
    )
    rows = rows.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    rows = rows.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 1)
    )
    counts = dict(
        rows.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can have at most {MAX_LANGUAGES} languages")

    def extract_excerpt(words: Column) -> Column:
        offset = F.col("draw") % F.greatest(
            F.array_size(words) - excerpt_words + 1, F.lit(1)
        )
        return F.array_join(F.slice(words, offset.cast("int") + 1, excerpt_words), " ")

    # Pre-filter to about twice the target sample size, so only a few excerpts are built, shuffled and ranked.
    thresholds = nested_literal(
        {lang: 2.0**64 * docs_per_language / n for lang, n in counts.items()},
        "map<string, double>",
    )
    candidates = rows.filter(F.col("draw") < thresholds[F.col("lang")]).withColumn(
        "text", let(split_words(F.col("text")), extract_excerpt)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= docs_per_language)
    )
    return LanguageModel.fit([(row.lang, row.text) for row in sample.collect()], seed)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Predict the language of every word, without a shuffle, and add three columns.

    ``lang_pred`` is the language with the highest expected count among words that contain a letter, with ties broken
    by name, and ``score`` is its expected fraction of those words. ``segments`` lists the runs of words with the same
    most likely language. Texts that are null, empty or have no letters get ``und``, 0 and no segments. Only the text
    is used, so duplicate rows get the same result. The output columns overwrite input columns of the same name.
    Empty input produces empty output.
    """
    limit_batches(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def label(texts: pa.Array) -> pa.Array:
        chunks = [
            texts[rows]
            for rows in iter_slices(texts, _SLICE_BYTES // max(len(model.languages), 4))
        ]
        return pa.concat_arrays([model.label(chunk) for chunk in chunks or [texts]])

    return expand_struct(docs, label(text_col))


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding ASCII punctuation. Words with no letters become null."""
    terms = pc.utf8_lower(pc.ascii_trim(words, string.punctuation)).cast(pa.string())
    return pc.if_else(pc.match_substring_regex(terms, _LETTER), terms, None)


def _build_lexicons(
    terms: list[str | None], labels: list[int]
) -> tuple[pa.Array, np.ndarray]:
    """Return the words frequent in any language and their class IDs, plus a final ID for out-of-vocabulary words."""
    labels_by_term = defaultdict(tuple)
    for (label, term), count in sorted(
        Counter(pair for pair in zip(labels, terms) if pair[1]).items()
    ):
        if count >= _MIN_LEXICON_COUNT:
            labels_by_term[term] += (label,)
    classes = {(): 0}
    class_ids = [
        classes.setdefault(languages, len(classes))
        for languages in [*labels_by_term.values(), ()]
    ]
    return pa.array(list(labels_by_term), pa.string()), np.array(class_ids, np.uint64)
