"""Writing results.

* ``write_load`` saves a stage result as one load of a table, stamped with audit columns,
  in a partition of its own: a rerun with the same load time replaces it.
* ``replace_partitions`` rewrites the partitions that a result has rows for, or is known to cover.
* ``save_findings`` keeps the full result of a check.
* ``replace_partition`` replaces exactly one load of a load-partitioned table with
  ``INSERT OVERWRITE ... PARTITION``, leaving every other load untouched.

Output locations are arguments.  When a caller gives none, ``workspace`` derives a
fresh folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging
import tempfile
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import moment

LOAD_PARTITION = "load_id"

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a folder of this process is made and
    registered as the checkpoint dir; on a cluster an unset folder is an error."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        base = sc.getCheckpointDir()
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="tidemark-")
            sc.setCheckpointDir(base)
    return base.rstrip("/")


def workspace(spark: SparkSession, name: str | None = None) -> str:
    """A new folder for one job run's tables, under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{name or 'run'}-{uuid.uuid4().hex[:12]}"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def audit_columns(ingestion_ts: dt.datetime, extra: Mapping[str, object] | None = None
                  ) -> dict[str, Column]:
    cols: dict[str, Column] = {"ingestion_ts": moment(ingestion_ts)}
    for k, v in (extra or {}).items():
        cols[k] = v if isinstance(v, Column) else F.lit(v)
    return cols


def write_load(df: DataFrame, path: str, ingestion_ts: dt.datetime,
               extra: Mapping[str, object] | None = None) -> None:
    """Write ``df`` as the load of ``ingestion_ts``, with the ``extra`` audit literals
    (reporting date, run date, ...).  A load has its own partition, so writing it again
    replaces it and leaves the others."""
    folder = f"{path}/{LOAD_PARTITION}={ingestion_ts:%Y%m%d%H%M%S%f}"
    df.withColumns(audit_columns(ingestion_ts, extra)).write.mode("overwrite").parquet(folder)


def replace_partitions(df: DataFrame, path: str, *partition_by: str, covers: Iterable[object] = ()
                       ) -> None:
    """Write ``df``, replacing exactly the partitions that it has rows for.

    ``covers`` names the values of the first partition column that ``df`` is the whole truth
    about, such as the dates of a rerun: those that it has no rows for lose their old ones."""
    spark, column, covers = df.sparkSession, partition_by[0], set(covers)
    old = read_or_none(spark, path) if covers else None
    stale = set()
    if old is not None:
        df = df.checkpoint()
        stale = {r[0] for r in old.select(column).distinct().collect()} & covers
        stale -= {r[0] for r in df.select(column).distinct().collect()}
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    for value in stale:
        replace_partition(spark, df.drop(column).limit(0), path, str(value), column)


def save_findings(findings: DataFrame, folder: str, name: str) -> int:
    """Save every row of a findings table; log and return how many there are."""
    path = f"{folder}/{name}"
    findings.write.mode("overwrite").parquet(path)
    n = findings.sparkSession.read.parquet(path).count()
    if n:
        log.warning("%s: %d findings, saved in %s", name, n, path)
    return n


def load_token(ts: Column) -> Column:
    """Partition value naming one load: its time as digits."""
    return F.date_format(ts, "yyyyMMddHHmmssSSSSSS")


def replace_partition(spark: SparkSession, df: DataFrame, path: str, partition_value: str,
                      partition_col: str = LOAD_PARTITION) -> None:
    """Replace the rows of one partition of the Parquet table at ``path`` by ``df``
    (which lacks the partition column) in a single overwrite; other partitions stay.
    An empty ``df`` removes that partition's rows."""
    table = f"tidemark_target_{uuid.uuid4().hex[:12]}"
    view = f"tidemark_source_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
    spark.sql(f"CREATE TABLE {table} ({cols}, `{partition_col}` string) USING parquet "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {table}")
        df.createOrReplaceTempView(view)
        select = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = "
                  f"'{partition_value}') SELECT {select} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
