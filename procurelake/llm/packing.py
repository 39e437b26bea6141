"""Packing tokenised texts into as few fixed-length sequences as possible.

Best fit in bulk: documents and gaps are ordered by size, each document looks
for its successor (the smallest gap that holds it), documents that want the
same gap are told apart by rank, all matches are made at once, the gaps shrink,
and the next sweep follows, largest documents first.

Lengths are whole numbers up to the sequence length, so documents of one length
are interchangeable.  A sweep therefore works on the number of documents and
gaps of each size, at most one entry per token of a sequence however large the
corpus is.  Spark tokenises the texts, ranks the pieces within their length, and
places them by rank; no task or driver ever holds more than that table.

Null and empty texts are packed as their end token alone; repeated rows are
packed one by one; a text longer than a sequence is cut into full sequences,
its first piece may be shorter; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.llm.tables import read_documents, written
from procurelake.llm.tokens import shared_encoder

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 1 << 20  # of text tokenised at once; workers run side by side


def cut(total: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    first = (total - 1) % size + 1
    return [(0, first), *((start, size) for start in range(first, total, size))]


def best_fit(counts: np.ndarray) -> np.ndarray:
    """Best-fit sweeps over ``counts`` documents of each length (index = length).

    Returns rows (length, first rank, first sequence, offset): the documents of
    this length from this rank on, up to the next row's rank, go to consecutive
    sequences from this one on, at this offset.  Sorted by length and rank."""
    size = len(counts) - 1
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # runs of (first sequence, how many) by gap
    filled = np.zeros(size + 1, bool)
    placed, opened = [], 0
    for length in range(size, 0, -1):
        rank, left = 0, int(counts[length])
        while left:
            step = int(filled[length:].argmax())
            gap = length + step
            if filled[gap]:
                first, many = gaps[gap].pop()
            else:  # nothing fits: as many new sequences as these documents can fill
                gap, first, many = size, opened, -(-left // (size // length))
                opened += many
            used = min(left, many)
            if used < many:
                gaps[gap].append((first + used, many - used))
            filled[gap] = bool(gaps[gap])
            if gap > length:
                gaps[gap - length].append((first, used))
                filled[gap - length] = True
            placed.append((length, rank, first, size - gap))
            rank, left = rank + used, left - used
    return np.array(sorted(placed), np.int64).reshape(-1, 4)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int, end: int, key: str, text: str,
                     with_ids: bool) -> DataFrame:
    """One row per piece, with its rank among pieces of equal length in its part."""
    end_bytes = np.array([end], "<u4").tobytes()
    names = [key, "piece", "start", "length", "ids_crc32", "part", "rank", *(["ids"] if with_ids else [])]
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            for texts in arrays.texts(batch.column(1), chunk_bytes=CHUNK_BYTES):
                ids, bounds = encoder.encode(texts)
                rows, source = [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = ids[a:b].tobytes() + end_bytes
                    for piece, (start, length) in enumerate(cut(b - a + 1, size)):
                        held = own[4 * start:4 * (start + length)]
                        rows.append((piece, start, length, zlib.crc32(held), part, seen[length], held)[:len(names) - 1])
                        seen[length] += 1
                        source.append(texts.first_row + i)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], names)

    schema = (f"`{key}` {dict(docs.dtypes)[key]}, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "part int, rank bigint" + ", ids binary" * with_ids)
    return docs.select(key, text).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN,
                   key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a tokenizers file that every executor can read.
    ``with_ids`` adds the piece's token ids as little-endian 32-bit bytes."""
    pieces = written(tokenized_pieces(docs, tokenizer, size, end, key, text, with_ids), "token-pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(parts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-ranks")

    counts = np.zeros(size + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(best_fit(counts))
    ranked = pieces.join(parts.select("length", "part", "earlier"), ["length", "part"]).select(
        key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []),
        (F.col("rank") + F.col("earlier")).alias("rank"))

    names = [*ranked.columns[:-1], "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = plan.value
        first = (steps[:, 0] << 44) + steps[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(first, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            columns = [*batch.columns[:-1], pa.array(steps[at, 2] + rank - steps[at, 1]), pa.array(steps[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"`{c}` {t}" for c, t in ranked.dtypes[:-1]) + ", sequence_id bigint, offset bigint"
    return ranked.mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from placements that carry ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda out, part: F.concat(out, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every document, with the tokenizer
    from the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_documents(spark, folder), tokenizer)
