"""The warehouse: five Parquet tables in one database, three of them partitioned by month.

Staging and fact rows are partitioned by the month of their file, time members
by their calendar month. A month is replaced by writing it to a fresh folder and
then pointing the table's partition there, so readers see the old rows until the
new ones are complete, and other months are left untouched. Dimensions only ever
gain members they do not hold yet, so a rerun of any load step changes nothing
it already wrote.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.operators.star import new_members
from tripstar.sources import versions

TABLE_DDL = {
    "staging_trips": ("trip_id STRING, start_time TIMESTAMP_NTZ, pu_location_id INT, do_location_id INT, "
                      "payment_id INT, start_geo_hash STRING, end_geo_hash STRING, "
                      "trip_duration_sec BIGINT, trip_distance_km DOUBLE, total_amount DOUBLE, "
                      "year_month STRING", "year_month"),
    "dim_time": ("time_id STRING, full_date TIMESTAMP_NTZ, year INT, month INT, day INT, hour INT, "
                 "minute INT, second INT, weekday INT, quarter INT", "year, month"),
    "dim_location": ("location_id INT, center_lat DOUBLE, center_lon DOUBLE, geo_hash STRING, "
                     "borough STRING", None),
    "dim_payment": ("payment_id INT, payment_type STRING", None),
    "fact_trip": ("trip_id STRING, start_time_id STRING, start_location_id INT, end_location_id INT, "
                  "payment_id INT, trip_duration_sec BIGINT, trip_distance_km DOUBLE, "
                  "total_amount DOUBLE, start_geo_hash STRING, end_geo_hash STRING, year_month STRING",
                  "year_month"),
}

_MONTH = re.compile(r"^\d{4}-\d{2}$")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_month(year_month: str) -> str:
    """Reject anything but a ``yyyy-MM`` label before it reaches SQL or a path."""
    if not isinstance(year_month, str) or not _MONTH.match(year_month):
        raise ValueError(f"not a yyyy-MM month label: {year_month!r}")
    return year_month


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def create_warehouse(spark: SparkSession, db: str, location: str, staging: str) -> None:
    """Create the database and its five tables where they are absent.

    A new table takes over the data that its folder already holds, so a lost
    catalog is rebuilt from storage. ``staging`` is the lake layer whose months
    the staging table reads.
    """
    _check_name(db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    for name, (columns, partition) in TABLE_DDL.items():
        table, folder = f"{db}.{name}", staging if name == "staging_trips" else f"{location}/{name}"
        if spark.catalog.tableExists(table):
            continue
        part, at = (f" PARTITIONED BY ({partition})", folder) if partition else ("", versions.live(spark, folder) or folder)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{part} LOCATION '{at}'")
        if partition:
            _attach_all(spark, table, folder, {}, partition.split(", "))


def _attach_all(spark: SparkSession, table: str, folder: str, found: dict[str, str], columns: list[str]) -> None:
    """Attach the folders of a table's partitions, named ``value`` or ``column=value``. Only folder names are listed."""
    if not columns:
        attach(spark, table, found, versions.live(spark, folder) or folder)
        return
    for name in versions.folders(spark, folder):
        value = name.removeprefix(f"{columns[0]}=")
        if re.fullmatch(r"[\d-]+", value):
            _attach_all(spark, table, f"{folder}/{name}", {**found, columns[0]: value}, columns[1:])


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def attach(spark: SparkSession, table: str, partition: dict[str, str | int], path: str) -> None:
    """Make ``path`` the folder of one partition; the switch is one change in the catalog."""
    spec = f"PARTITION ({', '.join(f'{c} = {v!r}' for c, v in partition.items())})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def detach(spark: SparkSession, table: str, partition: dict[str, str | int]) -> None:
    """Take a partition out of a table; its files stay."""
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({', '.join(f'{c} = {v!r}' for c, v in partition.items())})")


def months(spark: SparkSession, table: str) -> list[str]:
    """Months that a table partitioned by year_month holds, oldest first."""
    return sorted(r[0].removeprefix("year_month=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def create_month_table(spark: SparkSession, table: str, schema: StructType, location: str) -> None:
    """Create a table partitioned by year_month if it is absent, with the months that its folder already holds."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (year_month) LOCATION '{location}'")
        _attach_all(spark, table, location, {}, ["year_month"])


def _as_stored(df: DataFrame, table: str, without: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns and types of a table."""
    return df.select(*(F.col(f.name).cast(f.dataType) for f in df.sparkSession.table(table).schema if f.name not in without))


def overwrite_part(df: DataFrame, table: str, partition: dict[str, str | int], location: str) -> None:
    """Replace one partition of a table that is kept below ``location``."""
    folder = "/".join([location, *(f"{c}={v}" for c, v in partition.items())])
    attach(df.sparkSession, table, partition, versions.write(_as_stored(df, table, tuple(partition)), folder))


def overwrite_month(df: DataFrame, table: str, year_month: str, location: str) -> None:
    """Replace one month of a table that is partitioned by year_month."""
    overwrite_part(df, table, {"year_month": check_month(year_month)}, location)


def replace_table(df: DataFrame, table: str, location: str) -> None:
    """Replace every row of an unpartitioned table that is kept below ``location``."""
    path = versions.write(_as_stored(df, table), location)
    df.sparkSession.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    df.sparkSession.catalog.refreshTable(table)


def missing_members(batch: DataFrame, table: str, keys: list[str], parts: DataFrame | None = None) -> DataFrame:
    """Members of ``batch`` whose key the table does not hold yet.

    ``parts`` has the partitions that the batch falls into, one row for each
    calendar month; only these are read, however long the table's history is.
    """
    stored = batch.sparkSession.table(table)
    if parts is not None:
        months = [F.lit(False)]
        for row in parts.distinct().collect():
            months.append(F.lit(True))
            for column, value in row.asDict().items():
                months[-1] = months[-1] & (F.col(column) == value)
        stored = stored.where(reduce(or_, months))
    return new_members(batch, stored, keys).select(*stored.columns)


def append_new(batch: DataFrame, table: str, keys: list[str], parts: DataFrame | None = None) -> int:
    """Append the members of ``missing_members``; return how many.

    The count is observed while the rows are written, so the anti join runs
    once and the figure is that of the load itself.
    """
    obs = Observation(f"append_{table.replace('.', '_')}")
    fresh = missing_members(batch, table, keys, parts)
    if parts is not None:
        fresh = fresh.repartition(*parts.columns)
    fresh.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(obs.get.get("rows", 0) or 0)


def read_month(spark: SparkSession, table: str, year_month: str) -> DataFrame:
    """One month of a partitioned table; the filter prunes partitions."""
    return spark.table(table).where(F.col("year_month") == F.lit(check_month(year_month)))
