"""Pack tokenised documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length, or if packing whole documents would need too much
padding. The histogram of piece lengths defines a cutting-stock problem, whose solution gives the number of sequences
for each combination of lengths. Each piece is then ranked among pieces of the same length, and that rank alone
determines its sequence.
"""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import split_batches
from shelfcast.llm.corpus import document_key, limit_batches
from shelfcast.llm.cutting_stock import Pattern, plan_patterns_with_splits
from shelfcast.llm.tokenizing import ID_BYTES, Encoder
from shelfcast.sources import filesystem
from shelfcast.sources.literal import create_literal_df
from shelfcast.sources.scratch import materialize

_PIECES_SCHEMA = (
    "id bigint, draw bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = "slot_width bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their placements, stored separately so that planning never shuffles token data.

    ``pieces`` has ``piece_id``, the document id, ``start`` (token offset within the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). ``placements`` has ``piece_id``,
    ``sequence_id`` and ``offset``; the last two are zero-based and have no gaps.
    """

    pieces: DataFrame
    placements: DataFrame
    sequence_length: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with padded ``ids``, ``n_tokens`` (excluding padding) and piece ``offsets``."""
        placed = self.pieces.join(self.placements.hint("shuffle_hash"), "piece_id")
        grouped = placed.groupBy("sequence_id").agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        )
        padded = F.rpad(
            ids,
            self.sequence_length * ID_BYTES,
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        )
        return grouped.select(
            "sequence_id",
            padded.alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    granularity: int = 8,
    max_waste: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PackingResult:
    """Tokenise each text in full, append ``end_id``, and pack all tokens into sequences with little padding.

    Lengths are rounded up to a multiple of ``granularity`` tokens, which keeps the linear program small and costs
    about half that much padding per document. If more than ``max_waste`` of the sequences could be saved, pieces are
    split at half the sequence length, then at a quarter, and so on; ``max_waste=1`` disables this splitting.
    The tokenizer file is read once, from a local path or any URI Spark can access, and broadcast to the executors.

    A null or empty text becomes the single token ``end_id``. A long text fills whole sequences and leaves a shorter
    remainder. Every row is packed, including duplicates and rows with a null id. Pieces of equal length are ranked
    by a hash of id and text, so the result is deterministic. No other input column is read. Empty input produces
    no pieces.
    """
    if granularity < 1 or sequence_length < 1 or sequence_length % granularity:
        raise ValueError("sequence_length must be a positive multiple of granularity")
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(
        F.col(id_col).cast("bigint"),
        F.xxhash64(document_key(id_col, text_col)),
        text_col,
    )
    tokenized = _tokenize_into_pieces(
        texts.toDF("id", "draw", "text"), tokenizer_path, end_id, sequence_length
    )
    pieces = materialize(
        tokenized.withColumn("piece_id", F.monotonically_increasing_id())
    )

    width = F.ceil(F.col("length") / granularity).alias("width")
    histogram = dict(pieces.groupBy(width).count().collect())
    max_width, patterns = plan_patterns_with_splits(
        histogram, sequence_length // granularity, max_waste
    )
    pieces = _split_long_pieces(pieces, max_width * granularity, sequence_length)
    slots = _build_slots(spark, patterns)
    ranked = _rank_within_width(
        pieces.select(
            "piece_id", "length", width, F.xxhash64("draw", "start").alias("draw")
        )
    )

    join_condition = F.expr(
        "width = slot_width AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("width"), "rank")
    ) - F.col("length")
    placed = ranked.join(F.broadcast(slots), join_condition).withColumn(
        "sequence_id", sequence_id
    )
    return PackingResult(
        pieces.select(
            "piece_id",
            F.col("id").alias(id_col),
            "start",
            "length",
            "doc_tokens",
            "ids",
        ),
        placed.select("piece_id", "sequence_id", offset.alias("offset")),
        sequence_length,
    )


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    spark = texts.sparkSession
    tokenizer_uri = (
        tokenizer_path
        if "://" in tokenizer_path
        else f"file://{os.path.abspath(tokenizer_path)}"
    )
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": filesystem.read_text(spark, tokenizer_uri)}
    )
    end_token = end_id.to_bytes(ID_BYTES, "little")
    piece_bytes = max_length * ID_BYTES

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for batch in split_batches(batches, _SLICE_BYTES):
            documents = [
                ids + end_token
                for ids in tokenizer_bc.value["encoder"]
                .encode(batch["text"])
                .to_pylist()
            ]
            starts = [
                (row, pos)
                for row, ids in enumerate(documents)
                for pos in range(0, len(ids), piece_bytes)
            ]
            rows, pieces = [row for row, _ in starts], [
                documents[row][pos : pos + piece_bytes] for row, pos in starts
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "draw": batch["draw"].take(rows),
                    "start": [pos // ID_BYTES for _, pos in starts],
                    "length": [len(piece) // ID_BYTES for piece in pieces],
                    "doc_tokens": [len(documents[row]) // ID_BYTES for row in rows],
                    "ids": pieces,
                }
            )

    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _split_long_pieces(
    pieces: DataFrame, max_length: int, sequence_length: int
) -> DataFrame:
    """Split pieces every ``max_length`` tokens, except those that fill a whole sequence."""
    if max_length == sequence_length:
        return pieces
    length, offset = F.col("length"), F.col("skipped")
    step = F.when(length == sequence_length, length).otherwise(max_length)
    split_cols = {
        "piece_id": F.col("piece_id") * (sequence_length // max_length)
        + (offset / max_length).cast("bigint"),
        "start": F.col("start") + offset,
        "length": F.least(step, length - offset),
        "ids": F.substring(
            "ids", (offset * ID_BYTES + 1).cast("int"), (step * ID_BYTES).cast("int")
        ),
    }
    return pieces.withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), length - 1, step))
    ).withColumns(split_cols)


def _rank_within_width(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each ``width``, spreading frequent widths over many partitions to avoid skew.

    Rows are numbered within sorted range partitions. The broadcast table has one row per partition, plus one per width.
    """
    sort_cols = ["width", "draw", "piece_id"]
    index_cols = {
        "range": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        pieces.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(index_cols)
    )
    partition_stats = indexed.groupBy("width", "range").agg(
        F.count("*").alias("n"), F.min("number").alias("first")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("width").orderBy("range")) - F.col(
        "n"
    )
    offsets = partition_stats.select(
        "width", "range", (n_preceding - F.col("first")).alias("shift")
    )
    return indexed.join(F.broadcast(offsets), ["width", "range"]).withColumn(
        "rank", F.col("number") + F.col("shift")
    )


def _build_slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Assign a range of ranks to each width in each pattern. Each width appears in at most a few patterns."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        for width, count in pattern.pieces.items():
            slots.append(
                (
                    width,
                    next_rank[width],
                    next_rank[width] + count * pattern.repeats,
                    count,
                    first_sequence,
                )
            )
            next_rank[width] += count * pattern.repeats
        first_sequence += pattern.repeats
    return create_literal_df(spark, slots, _SLOTS_SCHEMA)
