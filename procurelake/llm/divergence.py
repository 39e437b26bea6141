"""How far the vocabulary of each source lies from the others of its language.

Terms are runs of letters; each language keeps those in enough of its documents.
A group (language and source), and each language as a whole, gives every kept
term a smoothed share in whole billionths.  Two reports follow: the distance of
each group from every other source of its language, and the terms that a group
uses more than its language does, the furthest first.

The second report needs only the first few terms of each group.  A term's place
rises with its count in the group, falls with its count in the language, and ties
go to the earlier term; so a term that k others beat or equal in all three can't
be among the first k.  Every task keeps the terms that fewer than k others
dominate (a skyband), these are merged by group, and only the rest are ranked.

Null text, language and source count as empty; a group without terms has no
counts but takes part; repeated rows count as often as they occur; very long
texts are read whole; an empty table gives an empty result.  Further columns are
not used.  The driver receives one row per group, of which the first report has
a row for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.llm.tables import read_documents, written
from procurelake.operators.joins import bounded_broadcast

LEAST_DOCUMENTS = 30
RANKS = 50
UNIT = 1_000_000_000   # shares are whole numbers of 1 / UNIT
SMOOTHING = 5          # added to every count
BROADCAST_TERMS = 200_000
SLICE_CELLS = 4_000_000  # shares of all sources that one task compares
STEP = 512             # terms that are held against a skyband at once

# Bytes of terms: letters, and all characters beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


# ---------------------------------------------------------------- counts

def spans_as_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte spans as one Arrow column, A-Z in lower case."""
    lengths = end - start
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    flat = LOWER[data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], lengths)]]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(flat)).cast(pa.string())


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) to (lang, source, term, n, docs), summed within parts of a task."""
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        group = lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary)) + source.indices.to_numpy().astype(np.uint64)
        salt = arrays.mix(group + np.uint64(1))
        for part in arrays.texts(batch.column(2), lower=True):
            words = part.words(TERM_BYTES)
            row = part.first_row + words.text
            key = arrays.mix(words.hash ^ salt[row])
            order = np.argsort(key, kind="stable")
            key, row = key[order], row[order]
            first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            new_document = np.diff(row, prepend=-1) != 0
            new_document[first] = True
            bounds, at, example = np.append(first, len(key)), order[first], pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(example), batch.column(1).take(example),
                 spans_as_strings(part.data, words.start[at], words.end[at]),
                 pa.array(np.diff(bounds)), pa.array(arrays.total_by(bounds, new_document))], ["lang", "source", "term", "n", "docs"])


def share(count: str, total: str) -> Column:
    """The smoothed share of ``count`` in ``total``, exact for counts of any size."""
    return F.expr(f"1 + (cast({count} as decimal(20,0)) + {SMOOTHING}) * {UNIT} div nullif(cast({total} as decimal(20,0)) + {SMOOTHING} * n_terms, 0)")


# ---------------------------------------------------------------- the first terms of each group

def undominated(n: np.ndarray, total: np.ndarray, term: np.ndarray, ranks: int) -> np.ndarray:
    """Positions of the terms that fewer than ``ranks`` others dominate by a count
    in the group as high, a count in the language as low, and an earlier place."""
    place = np.unique(term, return_inverse=True)[1]
    order = np.lexsort((place, total, -n))  # whatever dominates a term comes before it
    total, place = total[order], place[order]
    kept = np.zeros(0, np.int64)
    for at in range(0, len(order), STEP):
        new = np.arange(at, min(at + STEP, len(order)))
        rivals = np.concatenate([kept, new])
        beaten = (total[rivals] <= total[new, None]) & (place[rivals] < place[new, None]) & (rivals < new[:, None])
        kept = np.concatenate([kept, new[beaten.sum(axis=1) < ranks]])
    return order[kept]


def skyband(rows: DataFrame, ranks: int) -> DataFrame:
    """Of each task's rows (lang, source, term, n, total, value), those that can be
    among the first ``ranks`` of their group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            groups = batch.groupby(["lang", "source"], sort=False).indices.values()
            found = [at[undominated(*(batch[c].to_numpy()[at] for c in ("n", "total", "term")), ranks)] for at in groups]
            kept = batch.iloc[np.concatenate(found)] if found else batch
        if kept is not None:
            yield kept

    return rows.mapInPandas(run, rows.schema)


# ---------------------------------------------------------------- distances between groups

def distances(profiles: DataFrame, groups: pd.DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences of shares over slices of the
    terms.  ``groups`` has the share that each group gives a term it lacks."""
    members = {lang: g.reset_index(drop=True) for lang, g in groups.groupby("lang")}
    slices = 1 + max((len(g) * int(g["n_terms"][0]) for g in members.values()), default=0) // SLICE_CELLS

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lang = rows["lang"].iloc[0]
        sources, lacking = members[lang]["source"], members[lang]["lacking"].to_numpy()
        terms, column = np.unique(rows["term"], return_inverse=True)
        shares = np.repeat(lacking[:, None], len(terms), axis=1)
        shares[pd.Index(sources).get_indexer(rows["source"]), column] = rows["share"]
        many = len(sources)
        value = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
        return pd.DataFrame({"lang": lang, "source": np.repeat(sources.to_numpy(), many), "item": np.tile(sources.to_numpy(), many), "value": value})

    return profiles.groupBy("lang", (F.crc32("term") % slices).alias("slice")).applyInPandas(
        run, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, ranks: int = RANKS) -> DataFrame:
    """(lang, source, part, item, value, rank): part ``pair`` has every other source
    of the language, part ``term`` the first ``ranks`` terms of the group."""
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = written(docs.mapInArrow(count_terms, "lang string, source string, term string, n bigint, docs bigint").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "group-terms")
    kept = written(counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    used = written(counts.drop("docs").join(bounded_broadcast(kept, BROADCAST_TERMS), ["lang", "term"]), "used-terms")

    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_n"))
    groups = docs.select("lang", "source").distinct().join(
        used.groupBy("lang", "source").agg(F.sum("n").alias("group_n")), ["lang", "source"], "left").join(
        F.broadcast(languages), "lang", "left").na.fill(0)
    groups = written(groups.withColumn("none", F.lit(0)).withColumn("lacking", F.coalesce(share("none", "group_n"), F.lit(0))).drop("none"), "groups")
    profiles = used.join(F.broadcast(groups), ["lang", "source"]).withColumn("share", share("n", "group_n"))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item").join(
        distances(profiles, groups.toPandas()), ["lang", "source", "item"], "left").na.fill(0, ["value"])

    more = profiles.withColumn("value", F.col("share") - share("total", "lang_n")).where("value > 0").select(
        "lang", "source", "term", "n", "total", "value")
    terms = skyband(skyband(more, ranks).repartition("lang", "source"), ranks).withColumnRenamed("term", "item")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", place.alias("rank")).union(
        terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", place.alias("rank")).where(F.col("rank") <= ranks))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports over all documents."""
    return source_divergence(read_documents(spark, folder))


SOURCE_DIVERGENCE_SQL = r"""
with docs as (select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms from documents),
words as (select id, lang, source, unnest(terms) as term from docs),
kept as (select lang, term, count(*) as total from words group by all having count(distinct id) >= 30),
used as (select lang, source, term, count(*) as n from words join kept using (lang, term) group by all),
groups as (select lang, source, coalesce(sum(n), 0)::hugeint as group_n
           from (select distinct lang, source from docs) left join used using (lang, source) group by all),
languages as (select lang, count(*) as n_terms, sum(total)::hugeint as lang_n from kept group by all),
shares as (select lang, source, term, total, coalesce(n, 0) as n,
                  1 + 1000000000 * (coalesce(n, 0) + 5)::hugeint // (group_n + 5 * n_terms) as p,
                  1 + 1000000000 * (total + 5)::hugeint // (lang_n + 5 * n_terms) as q
           from groups join kept using (lang) join languages using (lang) left join used using (lang, source, term)),
pairs as (select a.lang, a.source, 'pair' as part, b.source as item,
                 coalesce((select sum(abs(x.p - y.p)) from shares x join shares y using (lang, term)
                           where x.lang = a.lang and x.source = a.source and y.source = b.source), 0)::bigint as value
          from groups a join groups b on a.lang = b.lang and a.source != b.source),
terms as (select lang, source, 'term' as part, term as item, (p - q)::bigint as value from shares where n > 0 and p > q),
ranked as (select *, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
           from (from pairs union all from terms))
select * from ranked where part = 'pair' or rank <= 50
"""
