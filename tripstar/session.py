"""Session settings and shared folders.

Jobs read ``spark.checkpoint.dir`` from the session and keep every
intermediate table and warehouse they write beneath it (or beneath
``spark.tripstar.lakeRoot`` when that is set), so a lost executor never loses
data that only lived on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.tripstar.lakeRoot"

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tripstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the project's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as it is. Only a
    local-mode session without one gets a fresh private folder, so tests and
    single-machine runs work; a cluster session without it is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripstar-checkpoints-"))
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root under which jobs without an explicit lake folder write."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lake"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def on_all_cores(scan: DataFrame) -> DataFrame:
    """Rows of a table just read, dealt over all cores if its files give fewer partitions than that.

    For costly work on each row of a small table, or of one large row group.
    Larger tables have more partitions than cores and are left as they are.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several later steps read to a fresh folder, and read it back.

    It is computed once, and Spark knows its size when it picks joins.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
