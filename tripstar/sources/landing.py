"""The lake layers: raw, transformed and staging months and the lookup.

Layout under a lake root:
``trips/{raw,transformed,staging}/<yyyy-MM>/``, ``trips/lookup/`` and
``warehouse/trip_dw.db/<table>/``. Each of these folders holds versions of its
data; a write adds one and leaves the last one readable until it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.sources import versions
from tripstar.sources.tables import read_lookup_csv
from tripstar.sources.warehouse import check_month

LAYERS = ("raw", "transformed", "staging")


def layer_path(lake: str, layer: str, year_month: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{lake}/trips/{layer}/{check_month(year_month)}"


def lookup_path(lake: str) -> str:
    return f"{lake}/trips/lookup"


def warehouse_path(lake: str) -> str:
    return f"{lake}/warehouse/trip_dw.db"


def write_layer(df: DataFrame, lake: str, layer: str, year_month: str) -> str:
    """Replace one month of a layer with Snappy Parquet files; return the folder that holds them."""
    return versions.write(df, layer_path(lake, layer, year_month), compression="snappy")


def read_layer(spark: SparkSession, lake: str, layer: str, year_month: str) -> DataFrame:
    """The month's data as last written completely; fails if it never was."""
    path = layer_path(lake, layer, year_month)
    return spark.read.parquet(versions.live(spark, path) or path)


def land_lookup(lookup: DataFrame, lake: str) -> DataFrame:
    """Replace the landed lookup with a headered CSV and read it back as text.

    The lookup is bounded by the number of zones, so it is written as one file.
    Values are kept exactly, blanks included (the CSV writer would trim them).
    """
    path = versions.write(lookup.coalesce(1), lookup_path(lake), "csv", header="true",
                          ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    return read_lookup_csv(lookup.sparkSession, path)
