"""Running DV01 totals per load as exposure loads arrive.

A streaming aggregation keeps the totals in checkpointed state; each micro-batch emits
the groups it changed (update mode) and ``foreachBatch`` appends them, tagged with the
batch id, to a change log.  The current totals are the latest version of each group,
and a replayed batch replaces its own partition of the log, so no load is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_code
from tidemark.operators.reshape import unpivot_tenors
from tidemark.sources import sinks
from tidemark.sources.tables import Tables, tables

GROUP = ("feed", "inception_date", "ingestion_ts", "security_currency", "tenor")


def load_totals(rows: DataFrame) -> DataFrame:
    """Exposure rows (batch or stream) to totals per load, currency and tenor."""
    long = unpivot_tenors(rows, ["feed", "inception_date", "ingestion_ts",
                                 clean_code("security_currency").alias("security_currency")])
    return long.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum(F.coalesce("dv01", F.lit(0.0))).alias("dv01"))


def start_totals_stream(spark: SparkSession, stream: DataFrame, log_dir: str, checkpoint: str):
    """Start the totals query over an exposure ``stream``; processes what is available."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), log_dir, "batch_id")

    return (load_totals(stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def current_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    log = spark.read.parquet(log_dir)
    w = Window.partitionBy(*GROUP)
    return (log.withColumn("_last", F.max("batch_id").over(w))
            .where(F.col("batch_id") == F.col("_last")).select(*GROUP, "rows", "dv01"))


def dv01_load_totals_stream(spark: SparkSession, tables_dir: str | Tables,
                            workspace: str | None = None) -> DataFrame:
    """Stream the exposure table through the running totals and return them."""
    t = tables(spark, tables_dir)
    ws = workspace or sinks.workspace(spark, "dv01-load-totals")
    q = start_totals_stream(spark, t.read_stream("dv01_exposures"), f"{ws}/totals_log",
                            f"{ws}/_checkpoints/totals")
    q.awaitTermination()
    return current_totals(spark, f"{ws}/totals_log")
