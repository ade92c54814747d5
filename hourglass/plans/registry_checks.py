"""Checks of the hand-kept registries: one row per (registry, row key, problem).

Problem rows are reported, and :func:`quarantine` splits them from the rows a
load may use, so a bad row never silently enters the warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.keys import ADDRESS_PATTERN, norm_address, parse_day
from hourglass.sources.tables import read_table

# Allowed values of the registries' type columns.
TICKER_CATEGORIES = ("cex", "dex")
PRODUCT_TYPES = ("HRC20", "LP", "MM")
ACCOUNT_TYPES = ("LP", "Treasury", "Masterchef", "MM Supply", "MM Borrow")

PROBLEM_COLUMNS = ["registry", "row_key", "problem", "n_rows"]


def _bad_address(c: Column) -> Column:
    return c.isNull() | ~c.rlike(ADDRESS_PATTERN)


def _bad_date(c: Column) -> Column:
    return c.isNotNull() & parse_day(c).isNull()


def _named(checks: dict[str, Column]) -> Column:
    """Names of the problems that a row has."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))


def account_key(df: DataFrame) -> Column:
    return F.concat_ws("|", norm_address("account_address"), F.col("account_type"), norm_address("product_address"))


def with_problems(registry: str, rows: DataFrame, products: DataFrame) -> DataFrame:
    """A registry's rows with ``row_key`` and the ``problems`` of each; exact copies are not one of them."""
    if registry == "tickers":
        return rows.withColumn("row_key", F.col("id").cast("string")).withColumn("problems", _named({
            "bad_address": (F.col("ticker_src_cat") == "dex") & _bad_address(F.col("ticker_name")),
            "unknown_type": ~F.coalesce(F.col("ticker_src_cat").isin(*TICKER_CATEGORIES), F.lit(False)),
        }))
    if registry == "products":
        return rows.withColumn("row_key", norm_address("address")).withColumn("problems", _named({
            "bad_address": _bad_address(F.col("address")),
            "bad_date": _bad_date(F.col("lp_end_date")),
            "unknown_type": ~F.coalesce(F.col("product_type").isin(*PRODUCT_TYPES), F.lit(False)),
        }))
    known = products.select(norm_address("address").alias("__p")).distinct().withColumn("__known", F.lit(True))
    joined = rows.withColumn("__p", norm_address("product_address")).join(known, "__p", "left")
    return joined.withColumn("row_key", account_key(joined)).withColumn("problems", _named({
        "bad_address": _bad_address(F.col("account_address")) | _bad_address(F.col("product_address")),
        "bad_date": _bad_date(F.col("min_date")) | _bad_date(F.col("max_date")),
        "unknown_type": ~F.coalesce(F.col("account_type").isin(*ACCOUNT_TYPES), F.lit(False)),
        "unknown_product": F.col("__known").isNull(),
    })).drop("__p", "__known")


def problems(tickers: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    rows = {"tickers": tickers, "products": products, "accounts": accounts}
    found = [with_problems(name, df, products).select(F.lit(name).alias("registry"), "row_key", F.explode("problems").alias("problem"))
             for name, df in rows.items()]
    lowered = accounts.withColumn("account_address", norm_address("account_address")).withColumn(
        "product_address", norm_address("product_address"))
    dup = lowered.groupBy(*lowered.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    d = dup.select(F.lit("accounts").alias("registry"), account_key(dup).alias("row_key"),
                   F.lit("duplicate").alias("problem"), F.col("n").alias("n_rows"))
    counted = reduce(lambda x, y: x.unionByName(y), found).groupBy("registry", "row_key", "problem").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counted.unionByName(d.groupBy("registry", "row_key", "problem").agg(F.sum("n_rows").alias("n_rows")))


def quarantine(registry: str, rows: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a registry into (usable rows, rows with a problem of their own).

    Another good row with the same key stays usable. Exact copies stay too; the loads merge them.
    """
    checked = with_problems(registry, rows, products)
    ok = F.size("problems") == 0
    return checked.where(ok).select(*rows.columns), checked.where(~ok).select(*rows.columns)


def validate_registries(spark: SparkSession, root: str) -> DataFrame:
    return problems(read_table(spark, root, "tickers"), read_table(spark, root, "products"),
                    read_table(spark, root, "accounts")).select(*PROBLEM_COLUMNS)
