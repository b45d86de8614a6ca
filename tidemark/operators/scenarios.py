"""Scenario losses: exposure profiles revalued under every shock scenario.

The shock cube (currency, tenor, scenario) is regrouped to one row per (currency, scenario)
holding a ``tenor -> shock`` map, and each exposure profile (one row per position group with
its per-tenor amounts) is paired with every scenario row of its shock currency.  The dot
product over tenors is then evaluated inside the row, so the pairing emits exactly one row per
(group, scenario) and no per-tenor intermediate rows are shuffled.  Where groups are as many
as positions, maps and arrays are turned into a column per tenor before the pairing
(``tenor_cells``), and each pair costs plain arithmetic only.

There are as many pairs as profiles times scenarios, far more than rows on either side.  So the
work is dealt by pairs: both sides are cut into tiles of at most about ``PROFILE_BLOCK`` profiles
and ``SCENARIO_BUCKET`` scenarios, and there is a partition for each tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scenarios and profiles of one key that a tile pairs, about.
SCENARIO_BUCKET = 2000
PROFILE_BLOCK = 2000
# Beyond so many tiles, a partition holds several.
MOST_PARTITIONS = 10_000


def shock_rows(shocks: DataFrame) -> DataFrame:
    """(currency, scenario, shock_map) from a keyed shock slice; null shocks are left
    out of the map, so they never match."""
    return (shocks.where(F.col("shock").isNotNull())
            .groupBy("currency", "scenario")
            .agg(F.map_from_entries(F.collect_list(F.struct("tenor", "shock"))).alias("shock_map")))


def deal_tiles(profile: DataFrame, key: str, scenarios: DataFrame, scenario_key: str = "currency",
               bucket: int = SCENARIO_BUCKET, block: int = PROFILE_BLOCK
               ) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``_tile``, partitioned by it: each profile meets each scenario with
    the same key in exactly one tile.  For few keys, such as currencies; rows without a key or a
    scenario number meet nothing."""
    spark = profile.sparkSession
    scenarios = scenarios.where(F.col("scenario").isNotNull())
    blocks = profile.groupBy(F.col(key).alias("_of")).agg(F.ceil(F.count("*") / block).alias("_blocks"))
    buckets = scenarios.groupBy(F.col(scenario_key).alias("_of")).agg(
        F.ceil(F.count("*") / bucket).alias("_buckets"))
    counts = blocks.join(buckets, "_of").withColumn("_first", F.lit(0).cast("bigint"))
    sizes, tiles = [], 0
    for r in counts.collect():  # as many as the keys
        sizes.append((r["_of"], r["_blocks"], r["_buckets"], tiles))
        tiles += r["_blocks"] * r["_buckets"]
    sizes = F.broadcast(spark.createDataFrame(sizes, counts.schema))
    # Sums may differ in their last digits when a lost task is repeated, so they don't decide.
    fixed = [c for c, t in profile.dtypes if t in ("string", "int", "bigint")]

    def dealt(side: DataFrame, of: str, own: Column, other: str, tile) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))
        return (side.join(sizes, side[of] == sizes["_of"]).withColumn("_own", own).withColumn("_other", every)
                .withColumn("_tile", F.col("_first") + tile(F.col("_own"), F.col("_other")))
                .drop(*sizes.columns, "_own", "_other")
                .repartition(max(1, min(tiles, MOST_PARTITIONS)), "_tile"))

    return (dealt(profile, key, F.pmod(F.xxhash64(*fixed), "_blocks"), "_buckets",
                  lambda own, other: own * F.col("_buckets") + other),
            dealt(scenarios, scenario_key, F.pmod(F.xxhash64("scenario"), "_buckets"), "_blocks",
                  lambda own, other: other * F.col("_buckets") + own))


def pair_with_scenarios(profile: DataFrame, key: str, scenarios: DataFrame,
                        scenario_key: str = "currency", bucket: int = SCENARIO_BUCKET,
                        block: int = PROFILE_BLOCK) -> DataFrame:
    """Inner-join every profile row to every scenario row with the same key."""
    profile, scenarios = deal_tiles(profile, key, scenarios, scenario_key, bucket, block)
    return profile.hint("merge").join(scenarios, "_tile").drop("_tile")


def tenor_cells(by_tenor: Column, tenors: Sequence[float], prefix: str,
                absent: Column | None = None) -> list[Column]:
    """A column ``prefix0``, ``prefix1``, ... for each tenor of a ``tenor -> value`` map; ``absent``,
    or else null, where the map lacks it."""
    cells = [F.try_element_at(by_tenor, F.lit(t)) for t in tenors]
    if absent is not None:
        cells = [F.coalesce(c, absent) for c in cells]
    return [c.alias(f"{prefix}{i}") for i, c in enumerate(cells)]


def dot_shock(entries: Column, shock_map: Column) -> Column:
    """Sum over entries of amount x shock; entries without a shock contribute nothing."""
    return F.aggregate(
        entries, F.lit(0.0).cast("double"),
        lambda acc, e: acc + F.coalesce(e["amount"] * F.try_element_at(shock_map, e["tenor"]),
                                        F.lit(0.0)))


def tenor_profile(df: DataFrame, keys: Sequence[str], tenor: str = "tenor",
                  amount: str = "amount", extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys`` with ``entries`` = array of (tenor, amount) summed per tenor;
    tenors are rounded to 6 places to match the shock grid."""
    per_tenor = (df.groupBy(*keys, F.round(tenor, 6).alias("tenor"))
                 .agg(F.sum(amount).alias("amount")))
    return per_tenor.groupBy(*keys).agg(
        F.collect_list(F.struct("tenor", "amount")).alias("entries"), *extra)


def convexity_term(avg_shock: Column, gamma: Column) -> Column:
    """0.5 x shock^2 x gamma."""
    return F.lit(0.5) * avg_shock * avg_shock * gamma


def leg_totals(liab_linear: Column, liab_gamma: Column, bond: Column, bank: Column
               ) -> dict[str, Column]:
    """Liability subtotal (null if a part is null), then the grand total with null legs
    as 0; every measure is finally zero-filled."""
    liab_total = liab_linear + liab_gamma
    total = (F.coalesce(liab_total, F.lit(0.0)) + F.coalesce(bond, F.lit(0.0))
             + F.coalesce(bank, F.lit(0.0)))
    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0))

    return {"liab_linear": z(liab_linear), "liab_gamma": z(liab_gamma),
            "liab_total": z(liab_total), "bond": z(bond), "bank": z(bank), "total": total}
