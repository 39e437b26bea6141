"""Near duplicates: a Jaccard join on word shingles, and its connected groups.

Each text is its set of distinct word runs (shingles), in one global order: rare
ones first, common ones last.  Two sets that are similar enough must share one
of their first few shingles.  These are the index keys as long as they are rare.
Only a set that is made up of common shingles almost wholly has common ones among
its first; it is also indexed by combinations of three neighbouring common ones,
from a prefix long enough that similar sets always share a combination.  What is
common is told by a table of counts of fixed size over all texts; it decides the
order alone, so its size and chance collisions never change a result.
Equal sets are one node throughout.

Each set also has a parity bitmap: every shingle flips one bit.  Two bitmaps never
differ in more bits than their sets in shingles, so they rule out most pairs that
are not similar, and no others.  What is left is looked at once more with longer
bitmaps, which also tell long texts apart.  Whole sets decide the rest exactly.

Within an index entry, every set is first compared with the entry's smallest and
largest member.  That joins large groups of copies with a number of comparisons in
proportion to the group.  Where sets of different groups are left in an entry, their
bitmaps are compared block by block within tasks, which return only pairs that may be
similar, so no link between groups is lost.  Two sets with a run of entries in common
meet in the first of the run only.

Null and empty texts have no shingles and no links; a text with fewer words than
a shingle is one shingle; repeated rows are one node but stay separate rows;
very long texts are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.llm.tables import cell_counts, passing_tables, read_documents, written
from procurelake.operators.joins import bounded_broadcast, has_at_most

COUNT_BITS = 21          # of the table of counts that tells common shingles
COMMON = 50              # occurrences beyond the usual count that make a shingle common
COMBINED = 3             # shingles in a combination
# Sets up to the first size stay indexed by single shingles; sets from the
# second on also by combinations.  Similar sets always share one of the two.
SINGLE_UP_TO, COMBINED_FROM = 20, 16
# Narrow rows (a few numbers each) that may be sent to all executors.
BROADCAST_NODES = 500_000
BROADCAST_ENTRIES = 1_000_000
PARITY_BITS, LONG_PARITY_BITS = 2048, 8192  # of sets to index, and of whole ones
BLOCK_SETS = 2_000       # of one entry that a task compares with as many others
TASK_ROWS = 50_000       # of index entries that are compared at a time, more or less
PAIRS_AT_ONCE = 500_000  # looked at together within a task


def prefix_sizes(size: int, percent: int) -> tuple[int, int]:
    """How many leading shingles to index singly, and how many common ones to combine."""
    alone = size - -(-percent * size // 100) + 1
    # The worst cases over all sizes that a similar set can have.
    apart = max(n + size - 2 * (-(-percent * (n + size) // (100 + percent)))
                for n in (-(-percent * size // 100), size, size * 100 // percent))
    return alone, (COMBINED - 1) * (apart + 1) + alone


def common_shingles(docs: DataFrame, words: int, text: str) -> np.ndarray:
    """For each value of a shingle's first bits, whether such shingles are common."""
    size = 1 << COUNT_BITS
    with passing_tables() as passing:
        counts = passing(cell_counts(docs, text, size, lambda part: first_bits(part.words().grams(words)[1]),
                                     arrays.SMALL_CHUNK_BYTES), "shingle-counts")
        average = (counts.agg(F.sum("n")).first()[0] or 0) / size
        found = counts.where(F.col("n") > average + 6 * average ** 0.5 + COMMON).select("cell").toPandas()  # a small part of the cells
    common = np.zeros(size, bool)
    common[found["cell"].astype(int)] = True
    return common


def first_bits(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_sets(docs: DataFrame, common: Broadcast, words: int, percent: int, key: str, text: str, whole: bool) -> DataFrame:
    """(key, node, size, alone, rare, parity, shingles): the ordered shingles of each
    row, all of them or only those to index; of these, ``alone`` are to be indexed
    singly and ``rare`` are not common.  ``node`` is null for a row without words."""
    names = [key, "node", "size", "alone", "rare", "parity", "shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.texts(batch.column(1), lower=True, chunk_bytes=arrays.SMALL_CHUNK_BYTES):
                found = part.words()
                at, gram = found.grams(words)
                # 63 bits of each hash; the sign bit puts rare shingles before common ones.
                value = (gram >> np.uint64(1)).view(np.int64)
                value[~common.value[first_bits(gram)]] |= np.int64(-1 << 63)
                bounds = np.searchsorted(found.text[at], np.arange(len(part) + 1))
                nodes, sizes, singles, rares, parities, kept = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own = value[a:b]
                    if a == b and found.counts[i]:  # fewer words than a shingle
                        few = found.hash[found.bounds[i]:found.bounds[i + 1]]
                        own = arrays.mix(np.array([hash_of(few)], np.uint64)).view(np.int64) | np.int64(-1 << 63)
                    own = np.unique(own)
                    alone, combined = prefix_sizes(len(own), percent) if len(own) else (0, 0)
                    rare = int(np.searchsorted(own, 0))
                    nodes.append(int(hash_of(own.view(np.uint64)).view(np.int64)) if len(own) else None)
                    sizes.append(len(own))
                    singles.append(alone)
                    rares.append(rare)
                    parities.append(parity(own, LONG_PARITY_BITS if whole else PARITY_BITS).tobytes())
                    kept.append(own if whole else own[:alone if rare >= alone else rare + combined])
                lengths = pa.array(np.cumsum([0, *map(len, kept)]), pa.int32())
                flat = np.concatenate(kept) if kept else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, len(part)), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(singles, pa.int32()), pa.array(rares, pa.int32()), pa.array(parities, pa.binary()), pa.ListArray.from_arrays(lengths, pa.array(flat))],
                    names)

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {dict(docs.dtypes)[key]}, node bigint, size bigint, alone int, rare int, parity binary, shingles array<bigint>")


def parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Which bits an odd number of the shingles flip, as bytes."""
    return np.packbits((np.bincount(shingles & (bits - 1), minlength=bits) & 1).astype(bool))


def parity_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1 if len(column) else 1)


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sets with these parity rows and summed sizes can overlap enough."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * sizes


def hash_of(values: np.ndarray) -> np.uint64:
    """One hash of a sequence of hashes."""
    place = arrays.mix(np.arange(1, len(values) + 1, dtype=np.uint64))
    return arrays.mix(np.array([(arrays.mix(values ^ place)).sum(dtype=np.uint64) + np.uint64(len(values))]))[0]


def index(sets: DataFrame) -> DataFrame:
    """(entry, before, rest, node, size, low, high) for all index entries that
    several nodes share, with the smallest and largest of these, the node's entry
    before this one, and how many shingles it can share if this is the first.

    The first shingle that two similar sets share is among the first ``alone`` of
    both.  If it is common, all that they share is common, so both have fewer rare
    shingles than ``alone`` and share a combination of common ones."""
    alone = F.when(F.col("size") <= SINGLE_UP_TO, F.col("alone")).otherwise(F.least("alone", "rare"))

    def listed(table: DataFrame, entries: Column, passed: int) -> DataFrame:
        return table.select("node", "size", entries.alias("entries")).select(F.inline(F.transform("entries", lambda e, i: F.struct(
            e.alias("entry"), F.get("entries", i - 1).alias("before"), (F.col("size") - i * passed).alias("rest")))), "node", "size")

    by_single = listed(sets, F.slice("shingles", F.lit(1), alone), passed=1)
    crowded = sets.where((F.col("rare") < F.col("alone")) & (F.col("size") >= COMBINED_FROM)).select(
        "node", "size", F.slice("shingles", F.col("rare") + 1, F.size("shingles")).alias("common"))
    last = F.greatest(F.size("common") - COMBINED + 1, F.lit(0))
    triples = F.transform(F.slice("common", F.lit(1), last), lambda s, i: F.xxhash64(
        s, *(F.get("common", i + j) for j in range(1, COMBINED))))
    entries = by_single.union(listed(crowded, triples, passed=0))
    # Every entry travels once, whether it is shared or not.
    same = Window.partitionBy("entry")
    return entries.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)}).where("low < high").distinct()


def similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return (100 * a >= percent * b) & (100 * b >= percent * a)


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with both sets and their sizes."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                       F.col("shingles").alias(f"set_{side}")), side)
    return pairs


def needed_overlap(percent: int) -> Column:
    return -F.floor(-(F.col("size_a") + F.col("size_b")) * percent / (100 + percent))


def outer_pairs(entries: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b): every node with the smallest and the largest one of each of its entries."""
    sizes = nodes.select(F.col("node").alias("pivot"), F.col("size").alias("pivot_size"))
    return entries.select("node", "size", F.explode(F.array("low", "high")).alias("pivot")).where("node != pivot").distinct().join(
        bounded_broadcast(sizes, BROADCAST_NODES), "pivot").where(similar_sizes(F.col("size"), F.col("pivot_size"), percent)).select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parity bitmaps leave room for enough overlap."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("parity").alias(f"parity_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (parity_rows(batch.column(f"parity_{side}")) for side in "ab")
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(a, b, sizes, percent)))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def block_pairs(table: pa.Table, percent: int) -> pa.Table:
    """The pairs of nodes of different groups that meet in an entry and may be
    similar; of entries cut into blocks, rows of two blocks or of one with itself."""
    table = table.sort_by("entry")
    entry, node, size, group, rest, block, low, high = (
        table.column(c).to_numpy() for c in ("entry", "node", "size", "group", "rest", "block", "low", "high"))
    first = table.column("before").is_null().to_numpy()
    before = table.column("before").fill_null(0).to_numpy()
    bits = parity_rows(table.column("parity"))
    others = np.searchsorted(entry, entry, "right") - np.arange(len(entry)) - 1
    ends = np.cumsum(others)
    found, row = [np.zeros((0, 2), np.int64)], 0
    while row < len(entry):
        done = ends[row] - others[row]
        stop = max(row + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        i = np.repeat(np.arange(row, stop), others[row:stop])
        j = i + 1 + np.arange(len(i)) - (ends[i] - others[i] - done)
        small, sizes = np.minimum(size[i], size[j]), size[i] + size[j]
        # Sets that also share the entry before this one have met there.
        open_ = (group[i] != group[j]) & ((before[i] != before[j]) | first[i] | first[j]) & (
            (low[i] == high[i]) | (block[i] != block[j])) & (100 * small >= percent * (sizes - small)) & (
            (100 + percent) * np.minimum(rest[i], rest[j]) >= percent * sizes)
        i, j, sizes = i[open_], j[open_], sizes[open_]
        near = may_be_similar(bits[i], bits[j], sizes, percent)
        found.append(np.sort(np.stack([node[i[near]], node[j[near]]], axis=1), axis=1))
        row = stop
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def pairs_between_groups(entries: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int,
                         passing: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs of nodes that share an entry but not yet a group, and may be similar."""
    # The smallest and the largest have been compared with all others.
    placed = entries.where("node != low and node != high").drop("low", "high").join(bounded_broadcast(groups, BROADCAST_NODES), "node", "left").withColumn("group", F.coalesce("group", "node"))
    mixed = placed.groupBy("entry").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("met")).where(
        "least != most").select("entry", F.ceil(F.col("met") / BLOCK_SETS).alias("blocks"))
    placed = passing(placed.join(bounded_broadcast(mixed, BROADCAST_ENTRIES), "entry"), "open-entries")
    tasks = placed.count() // TASK_ROWS + 1
    last = F.col("blocks") - 1
    spread = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    return spread.join(nodes.select("node", "parity"), "node").select(
        F.pmod(F.xxhash64("entry"), F.lit(tasks)).alias("task"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "entry", "before", "rest", "node", "size", "group", "parity").groupBy("task", "low", "high").applyInArrow(
        lambda table: block_pairs(table, percent), "a bigint, b bigint").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets overlap enough."""
    return with_sets(pairs, sets).where(F.size(F.array_intersect("set_a", "set_b")) >= needed_overlap(percent)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, group) with the smallest node of each connected group, by passing
    on the smallest label and following labels of labels."""
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("group").alias("far"))
        moved = written(lower.join(jump, "next").select("node", "old", F.least("next", "far").alias("group")), "labels")
        labels = moved.select("node", "group")
        if moved.where("old != group").isEmpty():
            return labels


def texts_of(docs: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The documents with the keys of these rows, so that whole sets are made for few
    texts; all documents where that would shuffle the texts."""
    if not has_at_most(rows, BROADCAST_NODES):
        return docs
    return docs.join(F.broadcast(rows.select("first")), F.struct(docs[key]) == rows["first"], "left_semi")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """For each row: ``n_shingles`` and ``component_id``, the smallest key that
    its text is linked with directly or through others, itself included.  Texts
    link when their sets overlap in at least ``percent`` of their union."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words, text))
    with passing_tables() as passing:
        prefixes = passing(shingle_sets(docs, common, words, percent, key, text, whole=False), "shingle-prefixes")
        rows = written(prefixes.select(key, "node", "size"), "text-nodes")
        entries = passing(index(prefixes.where("node is not null")), "index-entries")
        members = entries.select("node").distinct()
        # Of equal sets the row with the smallest key stands for all, so that no shuffle has to carry copies.
        first_rows = passing(rows.where("node is not null").groupBy("node").agg(
            F.min(F.struct(key)).alias("first"), F.min(key).alias("least"), F.count("*").alias("copies")), "first-rows")

        def chosen(nodes: DataFrame) -> DataFrame:
            return nodes.join(first_rows.select("node", "first"), "node")

        def one_each(table: DataFrame, rows: DataFrame) -> DataFrame:
            return table.withColumn("first", F.struct(key)).join(bounded_broadcast(rows, BROADCAST_NODES), ["node", "first"], "left_semi").select(
                "node", "size", "parity", "shingles")

        nodes = passing(one_each(prefixes, chosen(members)).drop("shingles"), "candidate-nodes")
        compared = passing(outer_pairs(entries, nodes, percent), "compared-pairs")

        def decide(pairs: DataFrame) -> DataFrame:
            wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            with passing_tables() as briefly:
                first = briefly(chosen(wanted), "candidate-rows")
                sets = briefly(one_each(shingle_sets(texts_of(docs, first, key), common, words, percent, key, text, whole=True), first), "candidate-sets")
                left = briefly(possible_pairs(pairs, sets, percent), "likely-pairs")
                return passing(similar_pairs(left, sets, percent), "similar-pairs")

        links = decide(passing(possible_pairs(compared, nodes, percent), "possible-pairs"))
        groups = components(links)
        more = decide(passing(pairs_between_groups(entries, groups, nodes, percent, passing).join(compared, ["a", "b"], "left_anti"), "open-pairs"))
        if not more.isEmpty():
            groups = components(links.union(more))

        # Nodes with a copy or a link; every other row is a group of its own.
        named = first_rows.select("node", "least", "copies").join(groups, "node", "left").where("copies > 1 or group is not null").withColumn(
            "group", F.coalesce("group", "node"))
        smallest = named.groupBy("group").agg(F.min("least").alias("smallest"))
        named = written(named.join(bounded_broadcast(smallest, BROADCAST_NODES), "group").select("node", "smallest"), "named-groups")
    return rows.select(key, "node", F.col("size").alias("n_shingles")).join(bounded_broadcast(named, BROADCAST_NODES), "node", "left").select(
        key, "n_shingles", F.coalesce("smallest", F.col(key)).alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, 85 percent."""
    return near_duplicate_groups(read_documents(spark, folder), words=4, percent=85)
