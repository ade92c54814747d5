"""Portfolio analytics over many universes at once (a universe is an asset set and period).

Imputation, moments, covariance and scoring are DataFrame plans; only the
frontier's small quadratic programs run in Python, one universe per task.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import frontier as _frontier
from hourglass.operators.frontier import frontier_group
from hourglass.session import ship_by_value
from hourglass.sources.tables import read_table

FRONTIER_SCHEMA = ("universe_id long, eff_id int, asset string, weight double, avg_rtn double, "
                   "sd_rtn double, sr double")
CONSTRAINED_SCHEMA = FRONTIER_SCHEMA + ", sel_asset string, tgt_w double"
N_PORT = 50
FLOOR = 0.1
# Per-universe grids are built in salted slices: one slice per this many members of
# the side being split, and at most MAX_SLICES, so a large universe spreads over
# many tasks while a small one stays in one.
MEMBERS_PER_SLICE = 64
MAX_SLICES = 32


def _slices(members: DataFrame) -> DataFrame:
    """Slice count per universe from the number of rows ``members`` has in it."""
    n = F.count(F.lit(1))
    return members.groupBy("universe_id").agg(
        F.least(F.lit(MAX_SLICES), F.greatest(F.lit(1), F.ceil(n / F.lit(MEMBERS_PER_SLICE)))).cast("int")
        .alias("__k"))


def _salted(df: DataFrame, slices: DataFrame, by: str) -> DataFrame:
    """Tag each row with its slice: a hash of ``by`` modulo its universe's slice count."""
    return df.join(slices, "universe_id", "inner").withColumn(
        "__salt", F.pmod(F.xxhash64(by), F.col("__k")).cast("int")).drop("__k")


def _replicated(df: DataFrame, slices: DataFrame) -> DataFrame:
    """One copy of each row per slice of its universe (the bounded side of a salted join)."""
    return df.join(slices, "universe_id", "inner").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.col("__k") - 1))).drop("__k")


def impute(returns: DataFrame) -> DataFrame:
    """Full date x asset grid per universe; a missing return takes that date's cross-asset mean."""
    r = returns.dropDuplicates(["universe_id", "date", "asset"])
    assets = r.select("universe_id", "asset").distinct()
    dates = r.where(F.col("rtn").isNotNull()).groupBy("universe_id", "date").agg(F.avg("rtn").alias("day_mean"))
    # A universe's dates are bounded by the span; its assets are salted across slices.
    slices = _slices(assets)
    grid = _replicated(dates, slices).join(_salted(assets, slices, "asset"), ["universe_id", "__salt"], "inner").drop(
        "__salt")
    j = grid.join(r, ["universe_id", "date", "asset"], "left")
    return j.select("universe_id", "date", "asset", F.coalesce("rtn", "day_mean").alias("rtn"),
                    F.col("rtn").isNull().alias("imputed"))


def moments(imputed: DataFrame) -> DataFrame:
    g = imputed.groupBy("universe_id", "asset").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rtn").alias("mean"), F.stddev_samp("rtn").alias("sd"))
    return g.withColumn("sr", F.try_divide(F.col("mean"), F.col("sd")))


def covariance(imputed: DataFrame) -> DataFrame:
    """Sample covariance of every ordered asset pair of each universe.

    Each asset's returns become one date-ordered array (the grid is complete, so
    arrays align); the per-universe self-join then emits exactly the n*n output
    pairs and each covariance is a fold over two arrays. The join is salted by
    the first asset, so a large universe's pairs are built in many tasks.
    """
    series = imputed.groupBy("universe_id", "asset").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("date", "rtn"))), lambda s: s["rtn"]).alias("xs"))
    slices = _slices(series)
    a = _salted(series.select("universe_id", F.col("asset").alias("asset_i"), F.col("xs").alias("x")), slices,
                "asset_i")
    b = _replicated(series.select("universe_id", F.col("asset").alias("asset_j"), F.col("xs").alias("y")), slices)
    j = a.join(b, ["universe_id", "__salt"], "inner").drop("__salt")
    n = F.size("x")
    mx = F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v) / n
    my = F.aggregate("y", F.lit(0.0), lambda acc, v: acc + v) / n
    j = j.withColumn("mx", mx).withColumn("my", my)
    prods = F.zip_with("x", "y", lambda u, v: (u - F.col("mx")) * (v - F.col("my")))
    cov = F.when(n >= 2, F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v) / (n - 1))
    return j.select("universe_id", "asset_i", "asset_j", cov.alias("cov"))


def weights(slots: DataFrame, returns: DataFrame) -> DataFrame:
    """Slot share of each asset in each combo; the universe's other assets get weight 0."""
    s = slots.dropDuplicates(["universe_id", "combo_id", "slot"])
    n = s.groupBy("universe_id", "combo_id").agg(F.count(F.lit(1)).alias("n_slots"))
    k = s.groupBy("universe_id", "combo_id", "asset").agg(F.count(F.lit(1)).alias("k"))
    universe_assets = returns.select("universe_id", "asset").distinct()
    # Combos are salted across slices; each universe's asset list is copied to every slice.
    combos = n.select("universe_id", "combo_id")
    slices = _slices(combos)
    grid = _salted(combos, slices, "combo_id").join(
        _replicated(universe_assets, slices), ["universe_id", "__salt"], "inner").drop("__salt")
    members = grid.unionByName(k.select("universe_id", "combo_id", "asset")).distinct()
    return members.join(k, ["universe_id", "combo_id", "asset"], "left").join(
        n, ["universe_id", "combo_id"], "inner").select(
        "universe_id", "combo_id", "asset",
        (F.coalesce("k", F.lit(0)) / F.col("n_slots")).cast("double").alias("weight"))


def score(w: DataFrame, mom: DataFrame, cov: DataFrame) -> DataFrame:
    """Expected return, risk and ratio per candidate; assets without moments make them null."""
    held = w.where(F.col("weight") > 0)
    ret = held.join(mom.select("universe_id", "asset", "mean"), ["universe_id", "asset"], "left").groupBy(
        "universe_id", "combo_id").agg(
        F.sum(F.col("weight") * F.col("mean")).alias("s"), F.count(F.lit(1)).alias("k"),
        F.count("mean").alias("km"))
    avg = F.when(F.col("k") == F.col("km"), F.col("s"))
    i = held.select("universe_id", "combo_id", F.col("asset").alias("asset_i"), F.col("weight").alias("wi"))
    jj = held.select("universe_id", "combo_id", F.col("asset").alias("asset_j"), F.col("weight").alias("wj"))
    pairs = i.join(jj, ["universe_id", "combo_id"], "inner").join(
        cov, ["universe_id", "asset_i", "asset_j"], "left")
    var = pairs.groupBy("universe_id", "combo_id").agg(
        F.sum(F.col("wi") * F.col("wj") * F.col("cov")).alias("v"), F.count(F.lit(1)).alias("kp"),
        F.count("cov").alias("kc"))
    sd = F.when(F.col("kp") == F.col("kc"), F.sqrt(F.greatest(F.col("v"), F.lit(0.0))))
    out = ret.select("universe_id", "combo_id", avg.alias("avg_rtn")).join(
        var.select("universe_id", "combo_id", sd.alias("sd_rtn")), ["universe_id", "combo_id"], "inner")
    return out.withColumn("sr", F.try_divide(F.col("avg_rtn"), F.col("sd_rtn")))


def backtest(slots: DataFrame, imputed: DataFrame) -> DataFrame:
    """Each candidate portfolio held over its universe's dates with constant weights: total gain, worst day and deepest fall.

    An asset's returns travel as one array, so a portfolio meets as many rows as it has assets, not one per asset and day. Portfolios
    with an asset that has no returns have only their number of days.
    """
    s = slots.dropDuplicates(["universe_id", "combo_id", "slot"])
    held = s.groupBy("universe_id", "combo_id", "asset").agg(F.count(F.lit(1)).alias("k"))
    series = imputed.groupBy("universe_id", "asset").agg(F.array_sort(F.collect_list(F.struct("date", "rtn"))).alias("xs"))
    parts = held.join(series, ["universe_id", "asset"], "left").groupBy("universe_id", "combo_id").agg(
        F.array_sort(F.collect_list(F.struct("asset", "k", "xs"))).alias("parts"), F.sum("k").alias("n_slots"),
        (F.count("xs") == F.count(F.lit(1))).alias("whole"))
    universes = imputed.groupBy("universe_id").agg(F.countDistinct("date").alias("days"))
    slices = _slices(parts)
    salted = _salted(parts, slices, "combo_id").join(_replicated(universes, slices), ["universe_id", "__salt"], "left")
    # Every asset of a universe has the same dates, so the arrays align.
    daily = F.transform(F.col("parts")[0]["xs"], lambda x, i: F.struct(x["date"].alias("date"), (F.aggregate(
        "parts", F.lit(0.0), lambda total, p: total + p["k"] * F.get(p["xs"], i)["rtn"]) / F.col("n_slots")).alias("rtn")))
    days = salted.select("universe_id", "combo_id", F.coalesce("days", F.lit(0)).cast("long").alias("days"),
                         F.when(F.col("whole"), daily).alias("daily"))
    start = F.struct(F.lit(1.0).alias("value"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("fall"), F.lit(None).cast("date").alias("trough"))

    def hold(state: F.Column, day: F.Column) -> F.Column:
        value = state["value"] * (1 + day["rtn"])
        peak = F.greatest(state["peak"], value)
        fall = 1 - value / peak
        deeper = fall > state["fall"]
        return F.struct(value.alias("value"), peak.alias("peak"), F.when(deeper, fall).otherwise(state["fall"]).alias("fall"),
                        F.when(deeper, day["date"]).otherwise(state["trough"]).alias("trough"))

    return days.withColumn("end", F.aggregate("daily", start, hold)).select(
        "universe_id", "combo_id", "days", (F.col("end.value") - 1).alias("total_rtn"),
        F.array_min(F.transform("daily", lambda d: d["rtn"])).alias("worst_rtn"), F.col("end.fall").alias("max_drawdown"),
        F.col("end.trough").alias("trough_date"))


ship_by_value(_frontier)


def _moment_rows(mom: DataFrame, cov: DataFrame) -> DataFrame:
    m = mom.select("universe_id", F.col("asset").alias("asset_i"), F.col("mean").alias("mean_i"))
    return cov.join(m, ["universe_id", "asset_i"], "inner")


def efficient(mom: DataFrame, cov: DataFrame, n_port: int = N_PORT) -> DataFrame:
    """Long-only frontier per universe, solved in one Python task per universe."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return frontier_group(pdf, n_port, None)

    return _moment_rows(mom, cov).groupBy("universe_id").applyInPandas(fn, FRONTIER_SCHEMA)


def constrained(mom: DataFrame, cov: DataFrame, floor: float = FLOOR, n_port: int = N_PORT) -> DataFrame:
    """Frontier with the universe's first asset (by name) in [floor, 1] and the rest in [0, 1 - floor]."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return frontier_group(pdf, n_port, floor)

    return _moment_rows(mom, cov).groupBy("universe_id").applyInPandas(fn, CONSTRAINED_SCHEMA)


# ---- jobs over a folder of landed tables ----------------------------------------------

def _imputed(spark: SparkSession, root: str) -> DataFrame:
    return impute(read_table(spark, root, "asset_returns"))


def impute_returns(spark: SparkSession, root: str) -> DataFrame:
    return _imputed(spark, root)


def return_moments(spark: SparkSession, root: str) -> DataFrame:
    return moments(_imputed(spark, root))


def return_covariance(spark: SparkSession, root: str) -> DataFrame:
    return covariance(_imputed(spark, root))


def combo_weights(spark: SparkSession, root: str) -> DataFrame:
    return weights(read_table(spark, root, "portfolio_slots"), read_table(spark, root, "asset_returns"))


def score_portfolios(spark: SparkSession, root: str) -> DataFrame:
    imp = _imputed(spark, root)
    return score(combo_weights(spark, root), moments(imp), covariance(imp))


def backtest_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Total gain, worst day and deepest fall of every candidate portfolio over its universe's daily returns."""
    return backtest(read_table(spark, root, "portfolio_slots"), _imputed(spark, root))


def efficient_frontier(spark: SparkSession, root: str) -> DataFrame:
    imp = _imputed(spark, root)
    return efficient(moments(imp), covariance(imp))


def constrained_frontier(spark: SparkSession, root: str) -> DataFrame:
    imp = _imputed(spark, root)
    return constrained(moments(imp), covariance(imp))
