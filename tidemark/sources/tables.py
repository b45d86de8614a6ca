"""Access to the raw input tables.

Each input is one Parquet dataset under a tables directory, named after the table.
``EXPECTED_COLUMNS`` is the column contract every job checks before it runs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import moment

# Tenor columns of the exposure feed: ``dv01_<months>m``.
DV01_MONTHS = (1, 3, 6, 12, 24, 36, 60, 84, 120, 180, 240, 300, 360)
DV01_COLUMNS = tuple(f"dv01_{m}m" for m in DV01_MONTHS)

EXPECTED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dv01_exposures": ("feed", "asset_type", "inception_date", "program_code", "legal_id",
                       "security_currency", "source", *DV01_COLUMNS, "ingestion_ts"),
    "portfolio_map": ("program_code", "legal_id", "security_currency",
                      "lowest_level_portfolio_name", "ingestion_ts"),
    "portfolio_hierarchy": ("lowest_level_portfolio_name", "reporting_date_key", "tax_rate",
                            "tam_segment_name", "target_currency_name", "liability_segment_name",
                            "product_type_name", "country_name", "ingestion_ts"),
    "ear_shocks": ("effective_date", "currency", "tenor", "scenario", "shocks", "ingestion_ts"),
    "avg_shocks": ("reporting_date", "currency", "scenario", "avg_shocks", "ingestion_ts"),
    "ir_gamma": ("reporting_date", "gtd_tam_segment", "currency_code", "ir_gamma", "run_date",
                 "ingestion_ts"),
    "fx_rates": ("code", "date", "bs_rate", "is_rate", "ingestion_ts"),
    "par_curves": ("reporting_date", "currency_code", "curve_name", "tenor", "parcurvevalue",
                   "ingestion_ts"),
    "ref_weights": ("reporting_date", "liability_segment_name", "currency_code", "tenor",
                    "curve_name", "refportvalue", "ingestion_ts"),
    "gam_sensitivities": ("reporting_date", "source_file", "country_name",
                          "lowest_level_portfolio_name", "tax_indicator_name",
                          "balance_sheet_component_name", "ifrs_earnings_component_name",
                          "scenario_name", "amount", "ingestion_ts"),
    "stress_sizes": ("currency", "scenario", "is_urr", "shocks_bps", "ingestion_ts"),
    "dim_members": ("dimension", "member_key", "member_name", "calendar_date",
                    "previous_quarter_end_date", "forecast_seq", "ingestion_ts"),
}

# Business-date column of each table that has one.
BUSINESS_DATE = {
    "dv01_exposures": "inception_date",
    "ear_shocks": "effective_date",
    "avg_shocks": "reporting_date",
    "ir_gamma": "reporting_date",
    "par_curves": "reporting_date",
    "ref_weights": "reporting_date",
    "gam_sensitivities": "reporting_date",
}


class Tables:
    """Reads ``<root>/<name>.parquet`` lazily; every call returns a fresh scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_stream(self, name: str) -> DataFrame:
        """The table as a file stream.  A table stored as a single file is streamed from
        its folder, restricted to that file name."""
        path = self.path(name)
        schema = self.read(name).schema
        reader = self.spark.readStream.schema(schema)
        if "://" not in path and os.path.isfile(path):
            folder, base = os.path.split(path)
            return reader.option("pathGlobFilter", base).parquet(folder)
        return reader.parquet(path)

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXPECTED_COLUMNS:
            return self.read(name)
        raise AttributeError(name)


class TablesAsOf(Tables):
    """The tables without the loads that came after ``moment``; the dimensions stay whole."""

    def __init__(self, source: Tables, moment: dt.datetime):
        super().__init__(source.spark, source.root)
        self.source, self.moment = source, moment

    def read(self, name: str) -> DataFrame:
        df = self.source.read(name)
        if name == "dim_members":
            return df
        return df.where(F.col("ingestion_ts") <= moment(self.moment))


def tables(spark: SparkSession, root: str | Tables) -> Tables:
    return root if isinstance(root, Tables) else Tables(spark, root)
