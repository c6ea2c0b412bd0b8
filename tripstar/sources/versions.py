"""Replace a folder's data without ever taking the old data away from readers.

Each write goes to a fresh version folder below the folder, and the newest
complete version is the live one. A write that stops half-way leaves a version
without its success marker, which nobody reads. Older versions stay where they
are, for readers that still use them; nothing here deletes files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]{8}$")


def _open(spark: SparkSession, folder: str):
    """Hadoop's path and file system for a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below a folder; none if it doesn't exist."""
    path, system = _open(spark, folder)
    if not system.exists(path):
        return []
    return sorted(s.getPath().getName() for s in system.listStatus(path) if s.isDirectory())


def live(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version of a folder, or None before the first one."""
    for name in reversed([n for n in folders(spark, folder) if _VERSION.match(n)]):
        marker, system = _open(spark, f"{folder}/{name}/_SUCCESS")
        if system.exists(marker):
            return f"{folder}/{name}"
    return None


def write(df: DataFrame, folder: str, source: str = "parquet", **options: str) -> str:
    """Write a table as the next version of a folder and return that version's path."""
    found = [int(m[1]) for m in map(_VERSION.match, folders(df.sparkSession, folder)) if m]
    path = f"{folder}/v{max(found, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    df.write.format(source).options(**options).save(path)
    return path
