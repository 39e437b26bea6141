"""What an ingestion run changed in the business tables.

Every table is built twice: from the stored attempts, and from the stored and the
newly appended ones read as one source.  Rows are compared whole and with their
number of copies, in one aggregation per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.plans.consolidate import Tables, write_table
from procurelake.sources import files

COUNTS = ["rows_before", "rows_after", "added", "removed"]


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows each table has, and how many rows of one are not in
    the other.  NULL equals NULL, and repeated rows count as often as they occur."""
    sides = before.withColumns({"_before": F.lit(1), "_after": F.lit(0)}).unionByName(
        after.withColumns({"_before": F.lit(0), "_after": F.lit(1)}))
    counts = sides.groupBy(*before.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    gained = F.col("_after") - F.col("_before")
    sums = (F.sum("_before"), F.sum("_after"), F.sum(F.greatest(gained, F.lit(0))), F.sum(F.greatest(-gained, F.lit(0))))
    return counts.agg(*(F.coalesce(c, F.lit(0)).alias(name) for c, name in zip(sums, COUNTS)))


def table_changes(spark: SparkSession, before: Tables, after: Tables, out_folder: str) -> DataFrame:
    """``tabela`` and the row counts and changes of every table.  The rebuilt tables
    are written to ``out_folder`` as BI files, except empty ones."""
    staging = files.scratch_folder(spark, "table-changes")
    report = files.join(staging, "report")
    for table, build in after.items():
        write_table(spark, build(), out_folder, table, staging)
        rebuilt = spark.read.parquet(files.join(staging, table))
        changed = row_changes(before[table](), rebuilt).select(F.lit(table).alias("tabela"), *COUNTS)
        changed.write.mode("append").parquet(report)
    return spark.read.parquet(report)
