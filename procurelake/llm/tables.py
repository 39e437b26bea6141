"""Reading corpus tables, splitting them into folds, counting, and cutting long lineages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.sources.files import exists, kept, remove_own_folder, scratch_folder
from procurelake.sources.logs import read_table

CELLS = 4096  # whose counts travel together

def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def fold(key: str | Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1``: the CRC-32 of the key as
    text; a null key counts as empty text."""
    col = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(col.cast("string"), F.lit(""))) % folds


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, so that a
    lost executor never repeats the work before it and every reader sees the
    same rows."""
    return kept(df, scratch_folder(df.sparkSession, name))


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``written`` for tables that nothing reads after the block, which deletes them."""
    paths: list[str] = []

    def passing(df: DataFrame, name: str) -> DataFrame:
        paths.append(scratch_folder(df.sparkSession, name))
        return kept(df, paths[-1])

    try:
        yield passing
    finally:
        for path in filter(exists, paths):
            remove_own_folder(path)


def cell_counts(docs: DataFrame, text: str, size: int, count: Callable[[arrays.Texts], np.ndarray],
                chunk_bytes: int = arrays.CHUNK_BYTES) -> DataFrame:
    """(cell, n): how often, over all texts, ``count`` lists each number from 0
    to ``size - 1``.  At most ``size`` rows, however many texts there are.

    Each task sends its counts in blocks of the narrowest integers that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in arrays.texts(batch.column(0), lower=True, chunk_bytes=chunk_bytes):
                np.add.at(total, count(part), 1)
        blocks = [(i, part) for i, part in enumerate(np.split(total, range(CELLS, size, CELLS))) if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in blocks], pa.int64()), pa.array(
            [part.astype(np.min_scalar_type(part.max())).tobytes() for _, part in blocks], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        first = table.column("block")[0].as_py() * CELLS
        total = np.zeros(min(CELLS, size - first), np.int64)
        for counts in table.column("counts").to_pylist():
            total += np.frombuffer(counts, f"u{len(counts) // len(total)}").astype(np.int64)
        held = np.flatnonzero(total)
        return pa.table({"cell": first + held, "n": total[held]})

    return docs.select(text).mapInArrow(run, "block bigint, counts binary").groupBy("block").applyInArrow(add, "cell bigint, n bigint")


def tally(docs: DataFrame, text: str, size: int, count: Callable[[arrays.Texts], np.ndarray]) -> np.ndarray:
    """The same counts as one array on the driver, for a small ``size``."""
    found = cell_counts(docs, text, size, count).toPandas()
    out = np.zeros(size)
    out[found["cell"].astype(int)] = found["n"]
    return out
