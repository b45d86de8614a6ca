"""Many-to-one enrichments and their keyed lookup tables.

Each ``*_lookup`` returns at most one row per key, so joining it never changes the
row count of the side it enriches.  Where a source repeats a key with different
values, the greatest value is kept so that results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import clean_code, int_text, normalize_name

BASE_CURRENCY = "CAD"
FALLBACK_CURRENCY = "USD"

# Program codes by the holding they belong to; other programs stay unclassified.
HOLDING_BY_PROGRAM = {
    "FI_21": "bond",
    "FI_22": "bond",
    "FI_23": "bond",
    "LB_10": "liability",
    "BK_30": "bank",
}

HIERARCHY_ATTRIBUTES = ("lowest_level_portfolio_name", "reporting_date_key", "tax_rate",
                        "tam_segment_name", "target_currency_name", "liability_segment_name",
                        "product_type_name", "country_name")


def portfolio_lookup(mapping: DataFrame) -> DataFrame:
    """Mapping slice keyed by cleaned (program_code, legal_id, security_currency);
    a repeated key keeps the greatest portfolio name."""
    return (mapping.select(clean_code("program_code").alias("program_code"),
                     int_text("legal_id").alias("legal_id"),
                     clean_code("security_currency").alias("security_currency"),
                     F.col("lowest_level_portfolio_name"))
            .groupBy("program_code", "legal_id", "security_currency")
            .agg(F.max("lowest_level_portfolio_name").alias("lowest_level_portfolio_name")))


def current_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """One row per normalized portfolio name (``portfolio_key``) of a hierarchy slice:
    the greatest ``reporting_date_key``, then the greatest ``tax_rate`` (null lowest)."""
    h = hierarchy.withColumn("portfolio_key",
                                          normalize_name("lowest_level_portfolio_name"))
    best = F.max(F.struct(*[F.col(c) for c in ("reporting_date_key", "tax_rate")],
                          *[F.col(c) for c in HIERARCHY_ATTRIBUTES
                            if c not in ("reporting_date_key", "tax_rate")])).alias("b")
    return (h.groupBy("portfolio_key").agg(best)
            .select("portfolio_key", *[F.col(f"b.{c}").alias(c) for c in HIERARCHY_ATTRIBUTES]))


def fx_lookup(spark: SparkSession, fx_slice: DataFrame, base: str = BASE_CURRENCY
              ) -> DataFrame:
    """Closing rate to the base currency per cleaned code of an FX slice; the base
    currency gets 1.0 unless the slice has it."""
    s = (fx_slice
         .groupBy(clean_code("code").alias("code"))
         .agg(F.max("bs_rate").alias("fx_rate")))
    base_row = spark.range(1).select(F.lit(base).alias("code"), F.lit(1.0).alias("fx_rate"))
    return s.unionByName(base_row.join(s, "code", "left_anti"))


def holding(program_code: Column) -> Column:
    expr = None
    for code, h in HOLDING_BY_PROGRAM.items():
        expr = F.when(program_code == code, F.lit(h)) if expr is None else expr.when(
            program_code == code, F.lit(h))
    return expr


def shock_keyed(shocks: DataFrame) -> DataFrame:
    """Shock slice keyed (currency, tenor rounded to 6 places, scenario); a repeated key
    keeps the greatest shock."""
    return (shocks.groupBy(clean_code("currency").alias("currency"),
                      F.round("tenor", 6).alias("tenor"),
                      F.col("scenario").cast("bigint").alias("scenario"))
            .agg(F.max("shocks").alias("shock")))


def avg_shock_keyed(avg_shocks: DataFrame) -> DataFrame:
    """Average-shock slice keyed (currency, scenario as an integer); repeats keep the
    greatest value."""
    return (avg_shocks.groupBy(clean_code("currency").alias("currency"),
                      int_text("scenario", "bigint").alias("scenario"))
            .agg(F.max("avg_shocks").alias("avg_shock")))


def gamma_keyed(gamma: DataFrame, level: str = "segment") -> DataFrame:
    """Gamma slice keyed (name, currency).  With
    ``level="segment"`` the name is normalized and matched to the portfolio's hierarchy
    segment; with ``level="portfolio"`` it is trimmed and matched to the portfolio name."""
    if "currency_code" not in gamma.columns:
        raise ValueError("gamma input has no currency column")
    if level == "segment":
        name = normalize_name("gtd_tam_segment")
    elif level == "portfolio":
        name = F.trim("gtd_tam_segment")
    else:
        raise ValueError("level must be 'segment' or 'portfolio'")
    return (gamma.groupBy(name.alias("gamma_name"), clean_code("currency_code").alias("currency"))
            .agg(F.max("ir_gamma").alias("gamma")))


def resolve_currency(df: DataFrame, col: str, available: DataFrame, out: str,
                     fallback: str = FALLBACK_CURRENCY) -> DataFrame:
    """Add ``out``: ``col`` itself when ``available`` (one column ``currency``) lists it,
    else the fallback currency (a null currency falls back too).  The list of
    currencies is bounded by the currency code set, so it is broadcast."""
    avail = available.select(F.col("currency").alias("_avail")).distinct()
    joined = df.join(F.broadcast(avail), df[col] == avail["_avail"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_avail"), F.lit(fallback))).drop("_avail")


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "left"
           ) -> DataFrame:
    """Enrich ``df`` with a one-row-per-key ``dim``."""
    return df.join(dim, on, how)
