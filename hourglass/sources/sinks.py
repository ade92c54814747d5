"""Parquet sinks: day-partitioned tables, versioned snapshots and tail reloads.

Partitioned tables are rewritten a partition at a time with Spark's dynamic
partition overwrite, so a rerun replaces only the days it touches. New content
is first staged in a folder of its own (never overwriting a path being read),
then swapped into the table's touched partitions.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.session import fresh_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def spread(df: DataFrame, by: list[str], files_per_partition: int = 1) -> DataFrame:
    """Shuffle so each output partition is written by ``files_per_partition`` tasks.

    A salt from a hash of the row spreads a large day over several tasks (and
    files) instead of one.
    """
    if files_per_partition <= 1:
        return df.repartition(*[F.col(c) for c in by])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    return df.repartition(*[F.col(c) for c in by], salt)


# A partitioned table keeps its schema beside its data, so an empty table (no data
# files at all) still reads back with its columns. Spark skips names starting with '_'.
SCHEMA_FILE = "_schema.json"


def save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    fs, p = _fs(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    out = fs.create(p, True)
    try:
        out.write(bytearray(schema.json().encode()))
    finally:
        out.close()


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by these sinks, with its saved schema when there is one."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if not fs.exists(p):
        return spark.read.parquet(path)
    stream = fs.open(p)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return spark.read.schema(T.StructType.fromJson(json.loads(text))).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], files_per_partition: int = 1) -> None:
    """Write ``df`` into the table at ``path``, replacing only the partitions it holds."""
    (spread(df, by, files_per_partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
    save_schema(df.sparkSession, path, df.schema)


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, by: list[str],
                         files_per_partition: int = 1) -> None:
    """Stage ``df`` in a fresh folder, then swap its partitions into ``path``.

    Safe when ``df`` was computed from the table at ``path`` itself.
    """
    stage = fresh_folder(spark, "stage")
    df.write.mode("overwrite").parquet(stage)
    write_partitioned(spark.read.parquet(stage), path, by, files_per_partition)
    remove_own_folder(spark, stage)


def write_snapshot(df: DataFrame, table_path: str) -> str:
    """Write a whole new version of a snapshot table; readers switch to it once complete."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{table_path.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest complete version of a snapshot table, or None."""
    if not path_exists(spark, table_path):
        return None
    fs, p = _fs(spark, table_path)
    versions = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            versions.append(str(st.getPath()))
    return max(versions) if versions else None


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame | None:
    v = latest_snapshot(spark, table_path)
    return spark.read.parquet(v) if v else None


def replace_tail(existing: DataFrame, fresh: DataFrame, starts: DataFrame, entity: str, day: str,
                 covered: DataFrame | None = None) -> DataFrame:
    """Per entity in ``starts``, replace every covered day >= its start with ``fresh``; keep the rest.

    ``starts`` has columns (``entity``, ``start``). Entities not in ``starts`` are untouched. ``covered`` lists the
    (``entity``, ``day``) pairs that a good reply answered, so a failed refetch never deletes stored days; without it,
    ``fresh`` answers all days of the entities that it has rows of.
    """
    s = starts.select(F.col(entity), F.col("start"))
    cols = existing.columns
    new = fresh.join(s, entity, "inner").where(F.col(day) >= F.col("start"))
    if covered is None:
        gone = existing.join(s, entity, "inner").where(F.col(day) >= F.col("start")).join(
            fresh.select(entity).distinct(), entity, "left_semi").select(entity, day)
    else:
        gone = covered.join(s, entity, "inner").where(F.col(day) >= F.col("start")).select(entity, day)
    keep = existing.join(gone.unionByName(new.select(entity, day)).distinct(), [entity, day], "left_anti")
    return keep.select(*cols).unionByName(new.select(*cols))
