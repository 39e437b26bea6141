"""Incremental refresh of the golden purchase and purchase-item tables.

Instead of rebuilding from the whole lake, a refresh reads only a batch of
newly stored attempts plus state kept from earlier batches (in a
``BatchStore``):

* ``*_pages``: the current successful page (attempt id, time) of every file;
* ``*_records``: the keyed records of those pages, as JSON text;
* ``rescue``: per legacy item file, the modality its first qualifying record
  names (purchases only);
* ``table``: the golden table itself.

A batch page replaces a stored page only when it is later (time, then id),
so late or replayed rows change nothing.  The keys touched are those of the
replaced pages' old and new records (and rescue candidates); only those keys
are fused again, and the table is upserted: touched keys are dropped and
their recomputed rows inserted, so keys with no remaining record disappear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.operators import envelopes as E
from procurelake.operators import state as S
from procurelake.operators.fusion import project_fields
from procurelake.plans import items, purchases
from procurelake.streaming.store import BatchStore, next_batch_id

PAGE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("attempt_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
RECORD_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("record", T.StringType()),
])
RESCUE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("id_compra", T.StringType()),
    T.StructField("modalidade", T.StringType()),
])
KEY_SCHEMA = T.StructType([T.StructField("key", T.StringType())])
FILE_KEY = S.FILE_KEY


class _State:
    """Read the latest committed version of each state kind before a batch."""

    def __init__(self, store: BatchStore, batch_id: int):
        self.store = store
        self.batch_id = batch_id
        self.prior = store.before(batch_id)[-1:]

    def read(self, kind: str, schema: T.StructType) -> DataFrame:
        return self.store.read(kind, schema, self.prior)

    def write(self, df: DataFrame, kind: str) -> DataFrame:
        self.store.write(df, kind, self.batch_id)
        return self.store.spark.read.schema(df.schema).parquet(self.store.path(kind, self.batch_id))


def replacing_pages(batch_log: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Current successful pages of the batch that are later than the stored
    page of their file (or whose file has none); with their parsed ``doc``."""
    new_pages = S.current_pages(E.parse_attempts(batch_log))
    stored = stored_pages.select(*FILE_KEY, F.col("attempt_id").alias("_s_id"), F.col("fetched_at").alias("_s_t"))
    joined = new_pages.join(stored, FILE_KEY, "left")
    later = F.struct("fetched_at", "attempt_id") > F.struct(F.col("_s_t"), F.col("_s_id"))
    return joined.filter(F.col("_s_id").isNull() | later).drop("_s_id", "_s_t")


def _records(pages: DataFrame, key_of: Callable[[Column], Column]) -> DataFrame:
    recs = pages.select("dataset", "file_name", F.posexplode(E.records_array("doc")).alias("pos", "record"))
    return recs.select(
        "dataset", "file_name", F.col("pos").cast("int").alias("pos"),
        key_of(F.col("record")).alias("key"), F.to_json("record").alias("record"),
    ).filter(F.col("key").isNotNull())


def _replace(stored: DataFrame, replaced_files: DataFrame, new_rows: DataFrame) -> DataFrame:
    return stored.join(replaced_files, FILE_KEY, "left_anti").unionByName(new_rows)


def _refresh_source(state: _State, batch_log: DataFrame, kind: str,
                    key_of: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Update one page/record state; returns (replaced pages with doc,
    updated records, keys touched)."""
    stored_pages = state.read(f"{kind}_pages", PAGE_SCHEMA)
    replaced = replacing_pages(batch_log, stored_pages)
    replaced_ids = state.write(replaced.select(*PAGE_SCHEMA.names), f"{kind}_replaced")
    files = replaced_ids.select(*FILE_KEY)
    state.write(_replace(stored_pages, files, replaced_ids), f"{kind}_pages")
    stored_records = state.read(f"{kind}_records", RECORD_SCHEMA)
    new_records = state.write(_records(replaced.join(files, FILE_KEY, "left_semi"), key_of), f"{kind}_new_records")
    old_keys = stored_records.join(files, FILE_KEY, "left_semi").select("key")
    records = state.write(_replace(stored_records, files, new_records), f"{kind}_records")
    touched = old_keys.unionByName(new_records.select("key"))
    return replaced, records, touched


def _parsed(records: DataFrame, touched: DataFrame) -> DataFrame:
    """The records of the keys touched; all others stay unparsed."""
    return records.join(touched.distinct(), "key", "left_semi").select("dataset", "file_name", "pos", F.parse_json("record").alias("record"))


def _with_fields(records: DataFrame, fields: list[str]) -> DataFrame:
    return records.withColumn("record", project_fields("record", fields))


def _upsert(state: _State, fresh: DataFrame, touched: DataFrame, key: str, columns: list[str]) -> DataFrame:
    keys = state.write(touched.distinct(), "touched").withColumnRenamed("key", key)
    stored = state.read("table", fresh.schema)
    kept = stored.join(keys, key, "left_anti")
    recomputed = fresh.join(keys, key, "left_semi")
    return state.write(kept.unionByName(recomputed).select(*columns), "table")


def refresh_purchases(store: BatchStore, purchase_batch: DataFrame, item_batch: DataFrame, units: DataFrame,
                      codes: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Fold new purchase and item attempts into the stored golden purchases."""
    batch_id = next_batch_id(store) if batch_id is None else batch_id
    state = _State(store, batch_id)
    _, records, touched = _refresh_source(state, purchase_batch, "purchase", purchases.purchase_key)
    # Legacy item files can rescue a purchase's modality.
    stored_item_pages = state.read("item_pages", PAGE_SCHEMA)
    replaced_items = replacing_pages(item_batch, stored_item_pages)
    item_ids = state.write(replaced_items.select(*PAGE_SCHEMA.names), "item_replaced")
    item_files = item_ids.select(*FILE_KEY)
    state.write(_replace(stored_item_pages, item_files, item_ids), "item_pages")
    stored_rescue = state.read("rescue", RESCUE_SCHEMA)
    new_rescue = state.write(purchases.rescue_candidates(replaced_items.join(item_files, FILE_KEY, "left_semi")),
                             "new_rescue")
    rescue = state.write(_replace(stored_rescue, item_files, new_rescue), "rescue")
    touched = touched.unionByName(
        stored_rescue.join(item_files, FILE_KEY, "left_semi").select(F.col("id_compra").alias("key"))
    ).unionByName(new_rescue.select(F.col("id_compra").alias("key")))
    keys = touched.distinct().withColumnRenamed("key", "id_compra")
    fused = purchases.fuse_purchases(
        purchases.keyed_purchase_records(_with_fields(_parsed(records, touched), purchases.PURCHASE_FIELDS)).join(keys, "id_compra", "left_semi"))
    rescued = purchases.rescue_by_purchase(rescue.join(keys, "id_compra", "left_semi"))
    fresh = purchases.golden_purchases(fused, rescued, units, codes)
    table = _upsert(state, fresh, touched, "id_compra", purchases.PURCHASE_COLUMNS)
    store.commit(batch_id)
    return table


def refresh_items(store: BatchStore, item_batch: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Fold new item attempts into the stored golden purchase items."""
    batch_id = next_batch_id(store) if batch_id is None else batch_id
    state = _State(store, batch_id)
    _, records, touched = _refresh_source(state, item_batch, "item", items.item_key)
    keys = touched.distinct().withColumnRenamed("key", "id_item")
    fresh = items.golden_items(items.fuse_items(
        items.keyed_item_records(_with_fields(_parsed(records, touched), items.ITEM_FIELDS)).join(keys, "id_item", "left_semi")))
    table = _upsert(state, fresh, touched, "id_item", items.ITEM_COLUMNS)
    store.commit(batch_id)
    return table


def current_table(store: BatchStore, schema: T.StructType) -> DataFrame:
    """The golden table as of the last committed batch."""
    return store.read("table", schema, store.committed()[-1:])
