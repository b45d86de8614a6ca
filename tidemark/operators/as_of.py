"""Point-in-time joins: what was known when a row arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.reshape import join_on_keys
from tidemark.sources.snapshots import LOAD_TS


def join_as_of(left: DataFrame, right: DataFrame, by: Sequence[str], out: str,
               left_ts: str = LOAD_TS, right_ts: str = LOAD_TS) -> DataFrame:
    """``left`` with a column ``out``: the struct of the other columns of the newest ``right`` row
    with the same ``by`` (null equals null) that is no later than the left row; null if none is.
    Of right rows with one time the greatest counts.

    The two sides are laid out in order of time, and the last right row is carried on.  Only the
    distinct times of the left side are laid out, so a key with many rows of few loads stays small.
    """
    by = list(by)
    payload = F.struct(*[c for c in right.columns if c not in by])
    events = right.groupBy(*by, F.col(right_ts).alias("_at")).agg(F.max(payload).alias("_event"))
    moments = left.select(*by, F.col(left_ts).alias("_at")).distinct()
    both = events.withColumn("_asks", F.lit(False)).unionByName(
        moments.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*by).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    known = (both.withColumn(out, F.last("_event", ignorenulls=True).over(so_far)).where("_asks")
             .select(*by, F.col("_at").alias(left_ts), out))
    return join_on_keys(left, known, [*by, left_ts], "left")
