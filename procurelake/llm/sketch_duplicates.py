"""Near duplicates by SetSketch registers: a sketch per text, bands, exact checks.

Each text is its set of distinct word runs (shingles), summed up by registers
that agree more often the more two sets overlap.  Texts that agree in a whole band
of registers meet.  With 32 bands of eight, a pair right at 85 percent meets with a
chance of 99.999 percent, a closer one more surely.

Where many texts meet, most are copies of one text, and more like it than like each
other.  So every text is first compared with the most central one of each of its
bands: the one that meets the most others.  That joins large groups with a number of
comparisons in proportion to their size.  Only where texts of different groups still
meet are they compared with each other, block by block within tasks that return
nothing but links.  A pair is compared if its sizes and the likelihood of its
registers allow a link; whole sets then decide exactly.

Null and empty texts have no shingles and no links; a text with fewer words than a
shingle is one shingle; equal sets are one node but stay separate rows; null keys
never name a group unless all its keys are null; very long texts are read whole; an
empty table gives an empty result.  Further columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.llm.near_duplicates import components, hash_of, similar_pairs, similar_sizes
from procurelake.llm.sketches import likely_similar, registers
from procurelake.llm.tables import read_documents, written
from procurelake.operators.joins import bounded_broadcast

BANDS, BAND_REGISTERS = 32, 8
REGISTERS = BANDS * BAND_REGISTERS
MARGIN = 0.09          # four standard errors of a similarity estimated from the registers
BLOCK_TEXTS = 512      # of one band that a task compares with as many others
BROADCAST_NODES = 500_000  # narrow rows (a few numbers each) that may be sent to all executors


def shingle_sets(part: arrays.Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of some texts, sorted within each, and their bounds."""
    found = part.words()
    at, value = found.grams(words)
    text = found.text[at]
    few = np.flatnonzero((found.counts > 0) & (found.counts < words))
    if len(few):
        whole = np.array([hash_of(found.hash[found.bounds[i]:found.bounds[i + 1]]) for i in few], np.uint64)
        value, text = np.concatenate([value, whole]), np.concatenate([text, few])
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(part) + 1))


def summaries(docs: DataFrame, words: int, key: str, text: str, whole: bool = False) -> DataFrame:
    """(key, node, size) of each row, with its registers or its ``whole`` set of
    shingles.  Equal sets have the same node; it is null without words."""
    names = [key, "node", "size", "shingles" if whole else "registers"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.texts(batch.column(1), lower=True):
                value, bounds = shingle_sets(part, words)
                size = np.diff(bounds)
                node = arrays.total_by(bounds, arrays.mix(value).view(np.int64))
                if whole:
                    last = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(value.view(np.int64)))
                else:
                    last = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(REGISTERS), len(part), [None, pa.py_buffer(registers(value, bounds, REGISTERS))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, len(part)), pa.array(node, mask=size == 0), pa.array(size), last], names)

    kind = "array<bigint>" if whole else "binary"
    return docs.select(key, text).mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, node bigint, size bigint, {names[-1]} {kind}")


def bands(nodes: DataFrame) -> DataFrame:
    """(band, node, size, central) for all bands of registers that several nodes
    share, with the node of the band that meets the most others."""
    keys = (F.xxhash64(F.lit(i), F.substring("registers", i * BAND_REGISTERS + 1, BAND_REGISTERS)) for i in range(BANDS))
    every = nodes.select("node", "size", F.explode(F.array(*keys)).alias("band"))
    shared = written(every.groupBy("band").agg(F.count("*").alias("met")).where("met > 1"), "shared-bands")
    entries = written(every.join(bounded_broadcast(shared, BROADCAST_NODES), "band"), "band-entries")
    meets = entries.groupBy("node").agg(F.sum("met").alias("meets"))
    central = entries.join(bounded_broadcast(meets, BROADCAST_NODES), "node").groupBy("band").agg(
        F.max(F.struct("meets", "node", "size")).alias("central"))
    return written(entries.join(bounded_broadcast(central.select("band", "central.node", "central.size").toDF(
        "band", "central", "central_size"), BROADCAST_NODES), "band"), "central-entries")


def likely_pairs(pairs: DataFrame, nodes: DataFrame, bound: float) -> DataFrame:
    """The pairs (a, b) whose registers make a similarity of ``bound`` or more likely."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("registers").alias(f"registers_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (register_rows(batch.column(f"registers_{side}")) for side in "ab")
            found = likely_similar(a, b, batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(), bound)
            yield batch.select(["a", "b"]).filter(pa.array(found))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def register_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def block_links(table: pa.Table, percent: int) -> pa.Table:
    """The links between texts of different groups that meet in one band: rows of
    two blocks, or of one block with itself."""
    group, block, size = (table.column(c).to_numpy() for c in ("group", "block", "size"))
    node, sketch, sets = table.column("node").to_numpy(), register_rows(table.column("registers")), table.column("shingles").combine_chunks()
    shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    start = np.concatenate([[0], np.cumsum(size)])
    band_rows = sketch.view(np.uint64)
    own_band = int(table.column("place")[0].as_py())
    held = np.zeros(len(shingle) + 1, bool)
    a, b = [], []
    for i in range(len(node) - 1):
        other = np.arange(i + 1, len(node))
        other = other[(group[other] != group[i]) & (100 * np.minimum(size[other], size[i]) >= percent * np.maximum(size[other], size[i]))]
        if block[0] != block[-1]:
            other = other[block[other] != block[i]]
        # Texts that also share an earlier band meet there.
        other = other[(band_rows[other, :own_band] != band_rows[i, :own_band]).all(axis=1)]
        other = other[likely_similar(sketch[other], sketch[i], size[other], size[i], percent / 100 - MARGIN)]
        if len(other):
            own = shingle[start[i]:start[i + 1]]
            held[own] = True
            ends = np.cumsum(size[other])
            inside = held[shingle[np.arange(ends[-1]) + np.repeat(start[other] - ends + size[other], size[other])]]
            shared = np.add.reduceat(inside, ends - size[other], dtype=np.int64)
            held[own] = False
            other = other[100 * shared >= percent * (size[other] + size[i] - shared)]
            a += [node[i]] * len(other)
            b += node[other].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_between_groups(entries: DataFrame, groups: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a band but not yet a group."""
    placed = entries.select("band", "node", "met").join(bounded_broadcast(groups, BROADCAST_NODES), "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    mixed = placed.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    blocks = F.ceil(F.col("met") / BLOCK_TEXTS)
    placed = placed.join(bounded_broadcast(mixed.select("band"), BROADCAST_NODES), "band").withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    whole = placed.join(nodes.select("node", "size", "registers"), "node").join(sets.select("node", "shingles"), "node")
    place = F.array_position(F.array(*(F.xxhash64(F.lit(i), F.substring("registers", i * BAND_REGISTERS + 1, BAND_REGISTERS))
                                       for i in range(BANDS))), F.col("band")) - 1
    return whole.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "group", "size",
                        "registers", "shingles", place.alias("place")).groupBy("band", "low", "high").applyInArrow(
        lambda table: block_links(table.sort_by("block"), percent), "a bigint, b bigint")


def sketch_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``n_shingles`` and ``component_id``, the smallest key that its
    text is linked with directly or through others, itself included.  Texts link
    when their sets overlap in at least ``percent`` of their union."""
    rows = written(summaries(docs, words, key, text), "set-sketches")
    nodes = written(rows.where("node is not null").groupBy("node").agg(
        F.min(key).alias("first"), F.count("*").alias("copies"), F.min("size").alias("size"), F.min("registers").alias("registers")), "distinct-sets")
    # Two different sets of fewer shingles can't overlap enough.
    entries = bands(nodes.where(F.col("size") * (100 - percent) >= percent))

    # Whole sets of the texts that meet any other.
    members = entries.select("node").distinct().join(nodes.select("node", F.struct("first").alias("first")), "node").select("first").distinct()
    met = docs.select(key, text).withColumn("first", F.struct(key)).join(bounded_broadcast(members, BROADCAST_NODES), "first", "left_semi")
    sets = written(summaries(met, words, key, text, whole=True).dropDuplicates(["node"]), "met-sets")

    pairs = entries.where((F.col("node") != F.col("central")) & similar_sizes(F.col("size"), F.col("central_size"), percent)).select(
        F.least("node", "central").alias("a"), F.greatest("node", "central").alias("b")).distinct()
    links = written(similar_pairs(written(likely_pairs(pairs, nodes, percent / 100 - MARGIN), "likely-pairs"), sets, percent), "central-links")
    groups = components(links)
    more = written(links_between_groups(entries, groups, nodes, sets, percent), "block-links")
    if not more.isEmpty():
        groups = components(links.union(more))

    # Nodes with a copy or a link; every other row is a group of its own.
    named = nodes.select("node", "first", "copies").join(groups, "node", "left").where("copies > 1 or group is not null").withColumn(
        "group", F.coalesce("group", "node"))
    smallest = named.groupBy("group").agg(F.min("first").alias("smallest"))
    named = written(named.join(bounded_broadcast(smallest, BROADCAST_NODES), "group").select("node", "smallest"), "named-groups")
    return rows.join(bounded_broadcast(named, BROADCAST_NODES), "node", "left").select(
        key, F.col("size").alias("n_shingles"), F.coalesce("smallest", F.col(key)).alias("component_id"))


def document_sketch_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document (five-word shingles, 85 percent), and
    whether it is the one of its group to keep."""
    found = sketch_duplicate_groups(read_documents(spark, folder), words=5, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
