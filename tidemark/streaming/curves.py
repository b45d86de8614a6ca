"""Curve moves maintained as par-curve loads arrive.

Each micro-batch of par-curve rows updates two tables, both partitioned by business
date and rewritten only for the dates the batch touches (dynamic partition overwrite):

* ``current``: the newest load of each reporting date seen so far;
* ``moves``: moves against the quarter end for every touched date after it, or for
  every date when the batch restates the quarter end itself; a restated date that shares no
  point with the quarter end loses its old moves.

Rewriting a date from the current snapshot is idempotent, so replaying a batch after a
failure gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.curves import CURVE_KEYS, curve_points
from tidemark.plans.context import resolve_context
from tidemark.sources import sinks
from tidemark.sources.snapshots import newest_load_per
from tidemark.sources.tables import Tables, tables


def apply_curve_batch(spark: SparkSession, batch: DataFrame, quarter_end: dt.date,
                      current_dir: str, moves_dir: str) -> None:
    """Fold one batch of par-curve rows into the current snapshots and the moves."""
    touched = [r[0] for r in batch.select("reporting_date").distinct().collect()]
    if not touched:
        return
    old = sinks.read_or_none(spark, current_dir)
    batch = batch.select("reporting_date", "ingestion_ts", *CURVE_KEYS, "parcurvevalue")
    pool = batch if old is None else batch.unionByName(
        old.where(F.col("reporting_date").isin(touched)))
    # Checkpointed: the snapshot being rewritten is also one of its inputs.
    # Merged by load and curve point: a replayed row replaces itself, and a load that comes
    # in two batches stays whole.
    sinks.shared_dir(spark)
    fresh = curve_points(newest_load_per(pool, ["reporting_date"]),
                         ["reporting_date", "ingestion_ts", *CURVE_KEYS]).checkpoint()
    sinks.replace_partitions(fresh, current_dir, "reporting_date")
    cur = spark.read.parquet(current_dir)
    base = cur.where(F.col("reporting_date") == F.lit(quarter_end))
    if quarter_end in touched:
        touched = [r[0] for r in cur.select("reporting_date").distinct().collect()]
    later = [d for d in touched if d > quarter_end]
    dates = cur.where(F.col("reporting_date").isin(later))
    b = base.select("currency_code", "curve_name", "tenor", F.col("parcurvevalue").alias("_b"))
    moves = dates.join(b, ["currency_code", "curve_name", "tenor"], "inner").select(
        "reporting_date", "currency_code", "curve_name", "tenor",
        F.round((F.col("parcurvevalue") - F.col("_b")) * F.lit(100.0), 4).alias("rate_change"))
    if later:
        sinks.replace_partitions(moves, moves_dir, "reporting_date", covers=later)


def curve_moves_stream(spark: SparkSession, tables_dir: str | Tables,
                       run_date: str | dt.date | None = None,
                       workspace: str | None = None) -> DataFrame:
    """Stream par curves into maintained moves against the quarter end; returns them."""
    t = tables(spark, tables_dir)
    q = resolve_context(t.dim_members, run_date).quarter_end
    ws = workspace or sinks.workspace(spark, "curve-moves-stream")
    stream = t.read_stream("par_curves")

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_curve_batch(spark, batch, q, f"{ws}/current", f"{ws}/moves")

    (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{ws}/_checkpoints/moves")
     .trigger(availableNow=True).start().awaitTermination())
    m = sinks.read_or_none(spark, f"{ws}/moves")
    if m is None:
        return spark.createDataFrame([], "reporting_date date, currency_code string, "
                                         "curve_name string, tenor double, rate_change double")
    return m.select("reporting_date", "currency_code", "curve_name", "tenor", "rate_change")
