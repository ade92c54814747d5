"""Session settings the jobs rely on, and shared scratch locations."""

from __future__ import annotations

import types
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that a task sorts or groups at once where tables are dealt by their number of rows.
ROWS_A_TASK = 100_000


def ensure_utc(spark: SparkSession) -> None:
    """Dates and hour buckets are defined in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or land intermediate tables write here, never to a
    machine-local folder. The setting must be present on the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "or pass an explicit output folder"
        )
    return str(path).rstrip("/")


def fresh_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unique folder path under ``base`` (default: the shared folder)."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def landed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, for steps that use them several times and would work them out each time."""
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def drop_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block remove their shuffle files when they end, not when Spark's driver next collects garbage.

    For steps whose result is written or checkpointed: a DataFrame that runs twice here would shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over as many tasks as ``count`` rows need, so that a task's share doesn't grow with the table.

    Bytes tell little where a few rows become many or long text packs well. ``count`` may be an upper bound.
    """
    return rows.repartition(max(2, count // ROWS_A_TASK + 1), *keys)


def ship_by_value(module: types.ModuleType) -> None:
    """Serialise ``module``'s functions by value into Python tasks.

    Executors then need only NumPy and pandas, not this package, to run the
    ``applyInPandas`` / ``mapInPandas`` steps. The module must import nothing else
    from this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
