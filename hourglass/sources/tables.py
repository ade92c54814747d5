"""Scans of the warehouse inputs: hand-kept registries and landed tables.

Every table has a declared schema; registries may also arrive as CSV, where an
empty cell is null and dates stay day-first text until parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.keys import norm_address, parse_day
from hourglass.session import ensure_utc

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tickers": _schema(
        ("id", L), ("ticker_name", S), ("ticker_alias", S), ("short_name", S), ("ticker_src_cat", S),
        ("ticker_src_network", S), ("exchange_name", S), ("direct_to_stable", I), ("asset1", S),
        ("asset2", S), ("data_src", S), ("data_src_network", S),
    ),
    "products": _schema(
        ("dex_platform", S), ("project_platform", S), ("masterchef_platform", S),
        ("masterchef_address", S), ("product_name", S), ("product_short_name", S), ("product_type", S),
        ("pid", I), ("address", S), ("friendly_alias", S), ("network", S), ("is_native", I),
        ("is_external_liquidity", I), ("lp_end_date", S),
    ),
    "accounts": _schema(
        ("platform", S), ("account_name", S), ("account_type", S), ("account_address", S),
        ("product_name", S), ("product_address", S), ("seq", I), ("network", S), ("min_date", S),
        ("max_date", S),
    ),
    "masterchefs": _schema(
        ("masterchef_address", S), ("platform", S), ("category", S), ("network", S),
        ("emission_token_seq", I), ("emission_token_address", S),
    ),
    "farm_functions": _schema(
        ("masterchef_address", S), ("network", S), ("friendly_name", S), ("fn_desc", S),
        ("fn_actual_name", S), ("fn_abi", S),
    ),
    "cex_responses": _schema(
        ("request_id", L), ("ticker", S), ("interval", S), ("network", S), ("data_src", S),
        ("window_start", TS), ("window_end", TS), ("url", S), ("body", S), ("attempts", I),
        ("error", S), ("fetched_at", TS),
    ),
    "dex_responses": _schema(
        ("request_id", L), ("pool_address", S), ("network", S), ("interval", S), ("data_src", S),
        ("window_start", TS), ("window_end", TS), ("url", S), ("body", S), ("attempts", I),
        ("error", S), ("fetched_at", TS),
    ),
    "block_headers": _schema(("blockchain", S), ("block", L), ("block_time", TS)),
    "call_log": _schema(
        ("call_id", L), ("blockchain", S), ("contract", S), ("method", S), ("arg", S), ("block", L),
        ("target_time", TS), ("result_hex", S),
    ),
    "native_replies": _schema(
        ("request_id", L), ("blockchain", S), ("address", S), ("block", L), ("body", S), ("attempts", I),
        ("error", S), ("fetched_at", TS),
    ),
    "history_pages": _schema(
        ("request_id", L), ("blockchain", S), ("address", S), ("page_index", I), ("page_size", I), ("body", S),
        ("attempts", I), ("error", S), ("fetched_at", TS),
    ),
    "code_probes": _schema(("blockchain", S), ("address", S), ("block", L), ("code", S)),
    "asset_returns": _schema(("universe_id", L), ("date", T.DateType()), ("asset", S), ("rtn", D)),
    "portfolio_slots": _schema(("universe_id", L), ("combo_id", L), ("slot", I), ("asset", S)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet scan of ``{root}/{name}.parquet`` with its declared schema."""
    ensure_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


REGISTRIES = ("tickers", "products", "accounts", "masterchefs", "farm_functions")
MALFORMED = "_malformed"


def read_registry_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """CSV scan of a registry with a header row.

    Quoted cells may hold commas, doubled quotes and line breaks. An empty cell is null; all other text stays as it is, 'NA' and leading
    zeros included. A row with a wrong number of cells or an unreadable number has its text in ``_malformed``.
    """
    ensure_utc(spark)
    schema = T.StructType([*SCHEMAS[kind].fields, T.StructField(MALFORMED, S)])
    rows = (
        spark.read.schema(schema)
        .option("header", True).option("enforceSchema", False).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED)
        .csv(path)
    )
    # A quoted empty cell reads as an empty text.
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == S else F.col(f.name) for f in schema])


def land_registries(spark: SparkSession, folder: str, target: str) -> None:
    """Land the CSV registries of ``folder`` as tables in ``target``, a new folder that loads can read.

    Malformed rows go to ``malformed/`` there, with their text.
    """
    for name in REGISTRIES:
        rows = read_registry_csv(spark, f"{folder}/{name}.csv", name)
        rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED).write.parquet(f"{target}/{name}.parquet")
        rows.where(F.col(MALFORMED).isNotNull()).write.parquet(f"{target}/malformed/{name}")


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Tracked holdings with lower-cased addresses and parsed dates; exact copies count once."""
    return (
        accounts.withColumn("account_address", norm_address("account_address"))
        .withColumn("product_address", norm_address("product_address"))
        .dropDuplicates()
        .withColumn("min_day", parse_day("min_date"))
        .withColumn("max_day", parse_day("max_date"))
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Products with lower-cased addresses and the pool end day parsed day-first."""
    return (
        products.withColumn("address", norm_address("address"))
        .withColumn("masterchef_address", norm_address("masterchef_address"))
        .withColumn("lp_end_day", parse_day("lp_end_date"))
    )


def scan_days(spark: SparkSession, path: str, day: str, since=None, entities: DataFrame | None = None,
              entity: str | None = None) -> DataFrame:
    """Scan a day-partitioned table from day ``since`` on, optionally only for the rows of ``entities``.

    The day filter is on the partition column, so Spark prunes whole day folders;
    the entity filter is a semi join to a (registry-sized) list of entities.
    """
    from hourglass.sources.sinks import read_saved

    df = read_saved(spark, path)
    if since is not None:
        df = df.where(F.col(day) >= F.lit(since))
    if entities is not None:
        df = df.join(entities.select(entity).distinct(), entity, "left_semi")
    return df
