"""Multi-source record fusion ("golden record").

The same entity (a purchase, an item) arrives from several feeds with
different field names and conflicting values.  Fusion runs as a single
``groupBy(key)``: per source the last record wins (``max_by`` over a total
record order), the master is the first present source in priority order, and
each output column then picks the first filled value along its own ordered
list of (source, field) candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions import json_values as J


def project_fields(record: Column | str, fields: list[str]) -> Column:
    """Struct of the named record fields, each a variant (NULL when absent).
    Projecting before the shuffle keeps unused payload out of it."""
    return F.try_variant_get(record, "$", J.struct_of(fields))


def source_rank(dataset: Column | str) -> Column:
    """Legacy folders rank before current-regime folders in the record order."""
    col = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.when(col.contains("legado"), F.lit(0)).otherwise(F.lit(1))


def record_order(dataset: str = "dataset", file_name: str = "file_name", pos: str = "pos") -> Column:
    """Total order of records: (legacy first, file name, position in page)."""
    return F.struct(source_rank(dataset).alias("r"), F.col(file_name).alias("f"), F.col(pos).alias("p"))


def fuse_by_source(records: DataFrame, key: str, source: str, order: str, value: str,
                   sources: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per ``key`` with one column per source holding that source's last
    record (``value`` at the greatest ``order``), NULL when the source is absent."""
    aggs = [
        F.max_by(F.col(value), F.when(F.col(source) == F.lit(s), F.col(order))).alias(s)
        for s in sources
    ]
    return records.groupBy(key).agg(*aggs, *(extra_aggs or []))


def master_of(sources: list[str]) -> tuple[Column, Column]:
    """The master record (first present source in priority order) and its source name."""
    record = F.coalesce(*[F.col(s) for s in sources])
    origin = F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in sources])
    return record, origin


def provenance(source: str, order: str, sources: list[str]) -> list[Column]:
    """Aggregates giving, per key, the sources present joined by commas in order
    of their first record."""
    return [F.min(F.when(F.col(source) == F.lit(s), F.col(order))).alias(f"_first_{s}") for s in sources]


def provenance_text(sources: list[str]) -> Column:
    seen = F.array_compact(
        F.array(*[
            F.when(F.col(f"_first_{s}").isNotNull(), F.struct(F.col(f"_first_{s}").alias("o"), F.lit(s).alias("s")))
            for s in sources
        ])
    )
    return F.array_join(F.transform(F.array_sort(seen), lambda x: x["s"]), ",")


def pick(*candidates: Column) -> Column:
    """First truthy candidate value (variant), NULL if none."""
    return J.first_truthy(*candidates)


def resolve_chains(df: DataFrame, chains: dict[str, list[Column]]) -> DataFrame:
    """Add one variant column per chain holding its first truthy candidate.

    Candidates, their truthiness flags and the picks are computed in separate
    projections, so each candidate is tested once instead of being inlined
    into every later expression that reads the pick (which makes generated
    code grow with the product of chain lengths)."""
    names = {name: [f"_{name}_c{i}" for i in range(len(cands))] for name, cands in chains.items()}
    staged = df.withColumns({n: c for name, cands in chains.items() for n, c in zip(names[name], cands)})
    staged = staged.withColumns({f"{n}_t": J.truthy(F.col(n)) for ns in names.values() for n in ns})
    picked = staged.withColumns({
        name: F.coalesce(*[F.when(F.col(f"{n}_t"), F.col(n)) for n in ns]) for name, ns in names.items()
    })
    return picked.drop(*[x for ns in names.values() for n in ns for x in (n, f"{n}_t")])
