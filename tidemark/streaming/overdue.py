"""Legal entities whose quarterly exposures are late, reported while the feeds are still coming in.

Each micro-batch of exposure rows updates two tables, both partitioned by business date:

* ``arrivals``: per feed, entity and business date, the first and the last load time seen;
* ``overdue``: the entities that had not arrived by a deadline that has passed.

The newest load time of any feed is the clock, so an entity is reported as soon as anything arrives
after its deadline, and rows that come late correct its report.  First and last times don't change
when rows are seen again or in another order, so a batch may be replayed after a failure.  The
arrivals have one row per entity and quarter, however many exposures there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import int_text
from tidemark.sources import sinks
from tidemark.sources.tables import Tables, tables

GRACE_DAYS = 7
COLUMNS = ("feed", "legal_id", "inception_date", "deadline", "arrived_ts")
ENTITY = ("feed", "legal_id")


def arrivals_of(rows: DataFrame) -> DataFrame:
    """First and last load time per feed, business date and entity; a null entity stands for rows
    that name none, which still show that the feed has the date."""
    return rows.groupBy("feed", int_text("legal_id").alias("legal_id"), "inception_date").agg(
        F.min("ingestion_ts").alias("first_ts"), F.max("ingestion_ts").alias("last_ts"))


def overdue_entities(arrivals: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """The entities that missed a passed deadline, with the time they arrived after all.

    An entity is expected in a feed on every business date of the feed after its own first one."""
    dates = arrivals.select("feed", "inception_date").distinct()
    since = arrivals.where("legal_id is not null").groupBy(*ENTITY).agg(F.min("inception_date").alias("since"))
    deadline = F.date_add("inception_date", grace_days).cast("timestamp_ntz")
    expected = since.join(F.broadcast(dates), "feed").where("inception_date > since").select(
        *ENTITY, "inception_date", deadline.alias("deadline"))
    clock = arrivals.select(F.max("last_ts")).scalar()
    return (expected.where(F.col("deadline") <= clock)
            .join(arrivals.drop("last_ts"), [*ENTITY, "inception_date"], "left")
            .where(F.col("first_ts").isNull() | (F.col("first_ts") > F.col("deadline")))
            .select(*ENTITY, "inception_date", "deadline", F.col("first_ts").alias("arrived_ts")))


def apply_exposure_batch(spark: SparkSession, batch: DataFrame, arrivals_dir: str, overdue_dir: str,
                         grace_days: int = GRACE_DAYS) -> None:
    """Fold one batch of exposure rows into the arrivals, and report anew."""
    sinks.shared_dir(spark)
    fresh = arrivals_of(batch).checkpoint()
    touched = [r[0] for r in fresh.select("inception_date").distinct().collect()]
    if not touched:
        return
    old = sinks.read_or_none(spark, arrivals_dir)
    if old is not None:
        seen = old.where(F.col("inception_date").isin(touched)).select(*fresh.columns)
        fresh = fresh.unionByName(seen).groupBy(*ENTITY, "inception_date").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).checkpoint()
    sinks.replace_partitions(fresh, arrivals_dir, "inception_date")
    arrivals = spark.read.parquet(arrivals_dir)
    dates = [r[0] for r in arrivals.select("inception_date").distinct().collect()]
    sinks.replace_partitions(overdue_entities(arrivals, grace_days), overdue_dir, "inception_date", covers=dates)


def overdue_exposures_stream(spark: SparkSession, tables_dir: str | Tables, workspace: str | None = None
                             ) -> DataFrame:
    """Stream the exposures through the maintained report of overdue entities, and return it."""
    t = tables(spark, tables_dir)
    ws = workspace or sinks.workspace(spark, "overdue-exposures")

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_exposure_batch(spark, batch, f"{ws}/arrivals", f"{ws}/overdue")

    (t.read_stream("dv01_exposures").writeStream.foreachBatch(each)
     .option("checkpointLocation", f"{ws}/_checkpoints/overdue").trigger(availableNow=True).start().awaitTermination())
    report = sinks.read_or_none(spark, f"{ws}/overdue")
    if report is None:
        report = spark.createDataFrame([], "feed string, legal_id int, inception_date date, "
                                           "deadline timestamp_ntz, arrived_ts timestamp_ntz")
    return report.select(*COLUMNS)
