"""File sinks and scratch space: BI CSV export, one-file-per-page lake
export, output-folder catalog.

Scratch folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path; a folder is only
created when the session has none, as in local runs and tests.  Only folders
created by the same call are ever removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# ---------------------------------------------------------------- paths and scratch space

def shared_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local one is set up only when
    the session has none."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="procurelake-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return join(shared_base(spark), f"{name}-{uuid.uuid4().hex}")


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def _filesystem(path: str):
    """(pyarrow filesystem, path inside it) for a local path or a URI."""
    from pyarrow import fs

    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return fs.LocalFileSystem(), local
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)


def exists(path: str) -> bool:
    from pyarrow import fs

    filesystem, inner = _filesystem(path)
    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once to a new folder and read back, so that no later step computes it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    filesystem, inner = _filesystem(path)
    filesystem.delete_dir(inner)


# ---------------------------------------------------------------- BI CSV

def _csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as True/False (as BI tools expect); the first column name is
    prefixed with a byte-order mark so each file starts with one."""
    cols = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(BOM + field.name if i == 0 else field.name))
    return df.select(*cols)


def write_bi_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a ``;``-separated UTF-8 CSV with BOM and header, replacing ``path``.
    Part files are written in parallel; ``single_file`` funnels the table
    through one task and suits only tables known to be small."""
    out = _csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Read-side stand-in for quoted empty text, so "" and NULL stay distinct.
EMPTY_MARK = "\u0001"


def read_bi_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by ``write_bi_csv`` with its original schema.
    The writer quotes empty text (``""``) and leaves NULL unquoted; reading
    keeps the two apart."""
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
           .option("emptyValue", EMPTY_MARK).csv(path))
    cols = [
        F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


# ---------------------------------------------------------------- output folder catalog

def file_catalog(spark: SparkSession, folder: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Name, last modification (``dd/MM/yyyy HH:mm:ss``, UTC) and size in KiB
    (two places, ties to even) of each ``<name>.csv`` table in ``folder``.
    A table written as part files counts the bytes of all parts and the
    latest part time.  Only file metadata is read, never contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        .load(folder).select("path", "modificationTime", "length")
    )
    table = F.coalesce(
        F.nullif(F.regexp_extract("path", r"/([^/]+)\.csv/[^/]+\.csv$", 1), F.lit("")),
        F.nullif(F.regexp_extract("path", r"/([^/]+)\.csv$", 1), F.lit("")),
    )
    utc_wall = F.timestamp_add("SECOND", F.unix_timestamp("modificationTime"),
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    per_table = files.select(table.alias("tabela"), utc_wall.alias("t"), "length").filter(
        ~F.col("tabela").isin(*exclude)).groupBy("tabela").agg(
        F.max("t").alias("t"), F.sum("length").alias("bytes"))
    return per_table.select(
        "tabela",
        F.date_format("t", "dd/MM/yyyy HH:mm:ss").alias("ultima_atualizacao"),
        F.bround(F.col("bytes") / F.lit(1024.0), 2).cast("double").alias("tamanho_kb"),
    )


# ---------------------------------------------------------------- one file per lake page

EXPORT_SCHEMA = "dataset string, file_name string, attempt_id bigint, bytes bigint"


def _page_writer(out_dir: str):
    """Task-side writer.  Self-contained (only pyarrow and pandas), so executors
    need nothing from this package to run it."""

    def write(batches):
        import pandas as pd
        from pyarrow import fs

        if out_dir.startswith("file:"):
            filesystem, base = fs.LocalFileSystem(), "/" + out_dir[len("file:"):].lstrip("/")
        elif "://" in out_dir:
            filesystem, base = fs.FileSystem.from_uri(out_dir)
        else:
            filesystem, base = fs.LocalFileSystem(), out_dir
        made = set()
        for pdf in batches:
            sizes = []
            for dataset, name, content in zip(pdf["dataset"], pdf["file_name"], pdf["content"]):
                folder = f"{base}/{dataset}"
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                data = content.encode("utf-8")
                with filesystem.open_output_stream(f"{folder}/{name}") as handle:
                    handle.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({
                "dataset": pdf["dataset"], "file_name": pdf["file_name"],
                "attempt_id": pdf["attempt_id"].astype("int64"), "bytes": pd.Series(sizes, dtype="int64"),
            })

    return write


def write_page_files(current: DataFrame, out_dir: str) -> DataFrame:
    """Write each row's ``content`` unchanged to ``<out_dir>/<dataset>/<file_name>``.
    Writes run inside the tasks (one file per page); a retried task rewrites
    the same files with the same bytes, so retries are safe."""
    target = out_dir if ("://" in out_dir or out_dir.startswith("file:")) else os.path.abspath(out_dir)
    return current.select("dataset", "file_name", "attempt_id", "content").mapInPandas(
        _page_writer(target), EXPORT_SCHEMA)
