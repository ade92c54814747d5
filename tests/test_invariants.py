"""Laws the warehouse tables must satisfy on the shared test tables."""

from pyspark.sql import functions as F

from hourglass.plans import chain, dimensions, prices
from hourglass.sources.tables import read_table


def test_balances_sum_to_supply(spark, sf001):
    assets = chain._assets(spark, sf001)
    sup = chain.supply_facts(chain._supply(spark, sf001), assets)
    bal = chain.fact_balances(spark, sf001)
    assert chain.balance_gaps(bal, sup).count() == 0
    tokens = bal.select("dim_asset_id", "target_time").distinct().count()
    keyed = sup.join(assets.where(~F.col("asset_type_l2").isin("LP", "CEX ticker")), "dim_asset_id", "left_semi")
    assert tokens == keyed.select("dim_asset_id", "target_time").distinct().count()


def test_vwap_within_inputs(spark, sf001):
    cex = prices.fact_cex_prices(spark, sf001)
    assets = chain._assets(spark, sf001)
    only_cex = prices.vwap(cex, cex.limit(0).withColumn("leg", F.lit("base")), assets,
                           read_table(spark, sf001, "accounts"))
    rng = cex.join(assets.select("dim_asset_id", "asset_short_name"), "dim_asset_id").groupBy(
        "datetime", "asset_short_name").agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.count("c").alias("n"),
                                            F.count(F.lit(1)).alias("m"))
    j = only_cex.join(rng, ["datetime", "asset_short_name"]).where(F.col("n") == F.col("m"))
    assert j.where((F.col("c") < F.col("lo") - 1e-9 * F.abs("lo")) | (F.col("c") > F.col("hi") + 1e-9 * F.abs("hi"))).count() == 0


def test_ids_stable_on_rerun(spark, sf001):
    t, p = read_table(spark, sf001, "tickers"), read_table(spark, sf001, "products")
    first = dimensions.dim_asset(t, p)
    again = dimensions.dim_asset(t, p, old=first)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_independent_of_partitioning(spark, sf001):
    def rows():
        return sorted(tuple(r) for r in prices.vwap_prices(spark, sf001).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(many)
    for a, b in zip(one, many):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(abs(x), abs(y)))


def test_farm_rows_complete(spark, sf001):
    f = chain.snapshot_farms(spark, sf001)
    assert f.where(F.col("alloc_points").isNull() | F.col("emission").isNull()).count() == 0
    assert f.groupBy("address", "masterchef_address", "target_time").count().where("count > 1").count() == 0
