"""Data-quality checks.  Each check returns a DataFrame of findings; ``require_*``
helpers raise instead, to stop a job before it computes on unusable input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_name
from tidemark.operators.lookups import FALLBACK_CURRENCY
from tidemark.operators.reshape import tenor_columns


def empty_slices(slices: Mapping[str, DataFrame]) -> list[str]:
    """The names of the slices without rows; all are probed in one job."""
    probe = None
    for name, df in slices.items():
        p = df.limit(1).select(F.lit(name).alias("name"))
        probe = p if probe is None else probe.unionByName(p)
    present = {r["name"] for r in probe.collect()} if probe is not None else set()
    return [n for n in slices if n not in present]


def require_nonempty(slices: Mapping[str, DataFrame]) -> None:
    """Raise if any slice has no rows."""
    empty = empty_slices(slices)
    if empty:
        raise ValueError(f"empty input slices: {', '.join(empty)}")


def missing_columns(df: DataFrame, expected: Sequence[str]) -> list[str]:
    have = {c.lower() for c in df.columns}
    return [c for c in expected if c.lower() not in have]


def require_same_count(before: DataFrame, after: DataFrame, what: str) -> None:
    """Raise if lookups changed the number of rows."""
    n, m = before.count(), after.count()
    if n != m:
        raise ValueError(f"the lookups of {what} changed {n} rows to {m}")


def shock_fallbacks(partial: DataFrame, shocks: DataFrame, avg: DataFrame) -> DataFrame:
    """Exposure currencies (null included) that have no rows in the shock or average
    shock slice and so borrow the fallback currency's."""
    ccys = partial.select("security_currency").distinct()
    parts = []
    for name, sl in (("shocks", shocks), ("avg_shocks", avg)):
        have = sl.select(F.col("currency").alias("_c")).distinct()
        fb_rows = sl.where(F.col("currency") == FALLBACK_CURRENCY).select(
            F.count(F.lit(1))).scalar()
        miss = ccys.join(F.broadcast(have), ccys["security_currency"] == have["_c"], "left_anti")
        parts.append(miss.select(F.lit(name).alias("input"), "security_currency",
                                 F.lit(FALLBACK_CURRENCY).alias("resolved_currency"),
                                 (fb_rows == 0).alias("fallback_missing")))
    return parts[0].unionByName(parts[1])


def unmapped_keys(partial: DataFrame) -> DataFrame:
    """Exposure keys whose after-tax DV01 became 0 for lack of a portfolio, a tax rate
    or an FX rate; one row per key and missing item."""
    keys = (partial.groupBy("program_code", "legal_id", "security_currency")
            .agg(F.sum("total_dv01").alias("dv01"),
                 F.max(F.col("lowest_level_portfolio_name").isNotNull()).alias("_mapped"),
                 F.max(F.col("tax_rate").isNotNull()).alias("_taxed"),
                 F.max(F.col("fx_rate").isNotNull()).alias("_fx")))
    items = F.array_compact(F.array(
        F.when(~F.col("_mapped"), F.lit("portfolio")),
        F.when(F.col("_mapped") & ~F.col("_taxed"), F.lit("tax_rate")),
        F.when(~F.col("_fx"), F.lit("fx_rate"))))
    return keys.select("program_code", "legal_id", "security_currency",
                       F.explode(items).alias("missing"), "dv01")


def missing_tenors(partial: DataFrame, shock_slice: DataFrame) -> DataFrame:
    """Per shock currency, the exposure tenors with no shock row or a null shock."""
    raw = shock_slice.select(F.upper(F.trim("currency")).alias("currency"),
                             F.round("tenor", 6).alias("tenor"), "shocks")
    avail = raw.select(F.col("currency").alias("_c")).distinct()
    exp = (partial.select("security_currency", F.round("tenor", 6).alias("tenor")).distinct()
           .join(F.broadcast(avail), F.col("security_currency") == F.col("_c"), "left")
           .select(F.coalesce("_c", F.lit(FALLBACK_CURRENCY)).alias("shock_currency"), "tenor")
           .distinct())
    flags = raw.groupBy(F.col("currency").alias("_fc"), F.col("tenor").alias("_ft")).agg(
        F.max(F.col("shocks").isNull()).alias("_has_null"))
    j = exp.join(flags, (F.col("shock_currency") == F.col("_fc"))
                 & (F.col("tenor") == F.col("_ft")), "left")
    miss = j.where(F.col("_fc").isNull() | F.col("_has_null"))
    return (miss.groupBy("shock_currency")
            .agg(F.array_sort(F.collect_set("tenor")).alias("tenors")))


def unmatched_gamma(partial: DataFrame, hierarchy: DataFrame, gamma: DataFrame,
                    level: str = "segment") -> DataFrame:
    """Liability groups with no gamma value, with their segment.  At ``level`` portfolio the
    gamma is looked up by portfolio name, else by segment."""
    groups = (partial.where(F.col("asset_holding") == "liability")
              .select("security_currency", "lowest_level_portfolio_name", "legal_id").distinct()
              .withColumn("portfolio_key", normalize_name("lowest_level_portfolio_name")))
    seg = hierarchy.select("portfolio_key", normalize_name("tam_segment_name").alias("tam_segment"))
    g = groups.join(seg, "portfolio_key", "left")
    name = F.col("tam_segment" if level == "segment" else "lowest_level_portfolio_name")
    gk = gamma.where(F.col("gamma").isNotNull()).select(F.col("gamma_name").alias("_gn"), F.col("currency").alias("_gc"))
    hit = g.join(gk, (name == F.col("_gn"))
                 & (F.col("security_currency") == F.col("_gc")), "left_anti")
    return hit.select("security_currency", "lowest_level_portfolio_name", "legal_id", "tam_segment")


def key_repeats(name: str, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Keys of a lookup slice that occur on more than one row, with the number of
    distinct rows among them.  ``keys`` are up to three text-valued expressions."""
    ks = list(keys) + [F.lit(None).cast("string")] * (3 - len(keys))
    return (df.groupBy(ks[0].alias("k1"), ks[1].alias("k2"), ks[2].alias("k3"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("values"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("lookup"), "k1", "k2", "k3", "rows", "values"))
