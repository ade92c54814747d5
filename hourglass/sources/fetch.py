"""Planning and fetching of remote requests, and replay of recorded replies.

Requests are rows: a price window per ticker, or a contract read per holding and
hour. :func:`fetch_responses` calls them from executors in ``mapInPandas``
(requests must be reads, since a retried task repeats them; the partition count
bounds the concurrent request rate). The result is landed before any use.
Offline, :func:`replay_price_windows` and :func:`replay_contract_calls` join the
plan to recorded replies instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions import hexword
from hourglass.functions.keys import chain_key
from hourglass.session import ship_by_value, spread
from hourglass.sources import remote
from hourglass.sources.bars import latest_fetch

ship_by_value(remote)

REPLY_FIELDS = [
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
]


def fetch_responses(requests: DataFrame, transport: remote.Transport, attempts: int = 3, pause_sec: float = 1.0,
                    partitions: int | None = None) -> DataFrame:
    """One reply row per request row (``url`` and nullable ``payload`` columns), with retries."""
    schema = T.StructType(list(requests.schema.fields) + REPLY_FIELDS)
    src = requests.repartition(partitions) if partitions else requests

    def run(batches):
        return remote.fetch_batches(batches, transport, attempts, pause_sec)

    return src.mapInPandas(run, schema)


def price_window_requests(windows: DataFrame, tickers: DataFrame, cex_url: str, dex_url: str) -> DataFrame:
    """URLs for planned windows: ``cex_url``/``dex_url`` are format strings over the window fields.

    Fields: ``{ticker}``, ``{network}``, ``{start_ms}``, ``{end_ms}``, ``{cb}``.
    """
    t = tickers.select("id", "ticker_src_network")
    w = windows.join(t, "id", "inner")
    net = chain_key("ticker_src_network")

    def fmt(template: str) -> F.Column:
        expr = F.lit(template)
        for name, col in (("ticker", F.col("ticker_name")), ("network", net), ("start_ms", F.col("start_ms")),
                          ("end_ms", F.col("end_ms")), ("cb", F.col("cb"))):
            expr = F.replace(expr, F.lit("{" + name + "}"), col.cast("string"))
        return expr

    url = F.when(F.col("ticker_src_cat") == "cex", fmt(cex_url)).otherwise(fmt(dex_url))
    return w.select("id", "ticker_name", "ticker_src_cat", "window_start", "window_end", "start_ms", "end_ms", "cb",
                    url.alias("url"), F.lit(None).cast("string").alias("payload"))


def contract_call_requests(calls: DataFrame, node_url: str | None, rpc_method: str = "hmyv2_call") -> DataFrame:
    """JSON-RPC bodies for planned contract reads (``contract``, ``data``, ``block``)."""
    call = F.struct(F.col("contract").alias("to"), F.col("data").alias("data"))
    body = F.format_string('{"jsonrpc":"2.0","method":"%s","params":[%s,%s],"id":1}',
                           F.lit(rpc_method), F.to_json(call),
                           F.coalesce(F.col("block").cast("string"), F.lit('"latest"')))
    return calls.withColumn("url", F.lit(node_url).cast("string")).withColumn("payload", body)


def replay_price_windows(windows: DataFrame, cex_responses: DataFrame, dex_responses: DataFrame) -> DataFrame:
    """One row per recorded reply to a planned ticker or pool, and one per planned window that no reply touches.

    Of replies to the same window the latest counts. ``recorded`` is false for windows still to be fetched.
    """
    columns = ["window_start", "window_end", "fetched_at", "request_id", "body", "error", "attempts"]
    replies = cex_responses.select(F.lit("cex").alias("kind"), F.col("ticker").alias("entity"), *columns).unionByName(
        dex_responses.select(F.lit("dex").alias("kind"), F.lower("pool_address").alias("entity"), *columns))
    payload = ["window_end", "body", "error", "attempts"]
    name = F.when(F.col("ticker_src_cat") == "dex", F.lower("ticker_name")).otherwise(F.col("ticker_name"))
    planned = windows.select(F.col("ticker_src_cat").alias("kind"), name.alias("entity"), "window_start", "window_end").distinct()
    answered = latest_fetch(replies, ["kind", "entity", "window_start"], payload).join(
        planned.select("kind", "entity").distinct(), ["kind", "entity"], "left_semi")
    p, r = planned.alias("p"), answered.alias("r")
    overlap = ((F.col("p.kind") == F.col("r.kind")) & (F.col("p.entity") == F.col("r.entity"))
               & (F.col("r.window_start") <= F.col("p.window_end")) & (F.col("r.window_end") >= F.col("p.window_start")))
    return answered.withColumn("recorded", F.lit(True)).unionByName(
        p.join(r, overlap, "left_anti").withColumn("recorded", F.lit(False)), allowMissingColumns=True)


def replay_contract_calls(calls: DataFrame, readings: DataFrame, count: int | None = None) -> DataFrame:
    """Planned reads (``contract, method, arg, target_time``) with the recorded result of the same read, if any.

    Readings without a ``target_time`` answer a read of any hour. ``count`` tells about how many readings there are, if they are many.
    """
    key = ["contract", "method", "__arg", *(["target_time"] if "target_time" in readings.columns else [])]
    # Reads without an argument have a null one, which equals no other in a join.
    r = readings.withColumn("__arg", F.coalesce("arg", F.lit(""))).select(*key, "result_hex")
    c = calls.withColumn("__arg", F.coalesce("arg", F.lit("")))
    if count is not None:
        c, r = spread(c, count, *key), spread(r, count, *key)
    return c.join(r, key, "left").drop("__arg").withColumn(
        "recorded", F.col("result_hex").isNotNull())


NATIVE_BALANCE_METHOD = "hmyv2_getBalanceByBlockNumber"
HISTORY_METHOD = "hmyv2_getTransactionsHistory"
NATIVE_DECIMALS = 18

# Fields of one transaction in an explorer history page, as landed.
TX_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()), T.StructField("blockNumber", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("input", T.StringType()), T.StructField("gas", T.LongType()),
    T.StructField("gasPrice", T.StringType()), T.StructField("nonce", T.LongType()),
    T.StructField("shardID", T.IntegerType()), T.StructField("toShardID", T.IntegerType()),
    T.StructField("transactionIndex", T.IntegerType()),
])


def latest_replies(recorded: DataFrame, key: list[str]) -> DataFrame:
    """One recorded reply per request key: the latest fetch wins."""
    payload = [c for c in ("body", "error", "attempts") if c in recorded.columns]
    pick = F.max(F.struct(F.col("fetched_at").alias("fetched_at"), *[F.col(c) for c in payload]))
    return recorded.groupBy(*key).agg(pick.alias("r")).select(
        *key, *[F.col(f"r.{c}").alias(c) for c in payload], F.col("r.fetched_at").alias("fetched_at"))


def native_balance_requests(addresses: DataFrame, clock_rows: DataFrame, node_url: str) -> DataFrame:
    """Balance-by-block reads per tracked address and hour, at the hour's block.

    ``addresses`` has ``blockchain, account_address, min_day, max_day``. Each address is
    expanded to its days first and joined to the clock on (chain, day), so the
    work spreads over days rather than landing on one chain key.
    """
    bounds = clock_rows.groupBy("blockchain").agg(F.min("target_date").alias("lo"), F.max("target_date").alias("hi"))
    first, last = F.greatest("min_day", "lo"), F.least("max_day", "hi")
    days = addresses.join(bounds, "blockchain", "inner").where(first <= last).select(
        "blockchain", "account_address", F.explode(F.sequence(first, last)).alias("target_date"))
    c = clock_rows.select("blockchain", "target_date", "target_time", F.col("attempt_block").alias("block"))
    j = days.join(c, ["blockchain", "target_date"], "inner")
    body = F.format_string('{"jsonrpc":"2.0","method":"%s","params":["%s",%d],"id":1}',
                           F.lit(NATIVE_BALANCE_METHOD), F.col("account_address"), F.col("block"))
    return j.select("blockchain", "account_address", "target_time", "target_date", "block",
                    F.lit(node_url).cast("string").alias("url"), body.alias("payload"))


def rpc_amount(body: F.Column, decimals: int = NATIVE_DECIMALS) -> F.Column:
    """The ``result`` of a JSON-RPC reply as a whole-unit amount: 0x hex (any width) or a decimal number."""
    res = F.get_json_object(body, "$.result")
    digits = F.lpad(F.regexp_replace(F.lower(res), "^0x", ""), hexword.WORD_DIGITS, "0")
    from_hex = F.when(F.length(digits) == hexword.WORD_DIGITS, hexword.uint_from_digits(digits))
    raw = F.when(F.lower(res).startswith("0x"), from_hex).otherwise(res.try_cast("double"))
    return raw / F.lit(10.0 ** decimals)


def rpc_integer(text: F.Column) -> F.Column:
    """A JSON-RPC integer field, 0x hex or decimal text, as a long."""
    t = F.lower(F.trim(text))
    return F.when(t.startswith("0x"), F.conv(F.regexp_replace(t, "^0x0*(?=.)", ""), 16, 10).try_cast("long")).otherwise(
        t.try_cast("long"))


def parse_block_headers(replies: DataFrame) -> DataFrame:
    """Block-by-number replies ``{"result": {"number", "timestamp"}}`` -> ``blockchain, block, block_time``.

    Times are epoch seconds; replies without a result give no row. Repeated
    probes of one block give repeated rows, which the block clock ignores.
    """
    number = rpc_integer(F.get_json_object("body", "$.result.number"))
    seconds = rpc_integer(F.get_json_object("body", "$.result.timestamp"))
    return replies.select("blockchain", F.coalesce(number, F.col("block")).alias("block"),
                          F.timestamp_seconds(seconds).alias("block_time")).where(
        F.col("block").isNotNull() & F.col("block_time").isNotNull())


def block_requests(blocks: DataFrame, node_url: str | None = None) -> DataFrame:
    """Block-by-number reads (``blockchain, block``) as JSON-RPC request rows."""
    body = F.format_string('{"jsonrpc":"2.0","method":"hmyv2_getBlockByNumber","params":[%d,{"fullTx":false}],"id":1}',
                           F.col("block"))
    return blocks.select("blockchain", "block", F.lit(node_url).cast("string").alias("url"), body.alias("payload"))


def code_requests(probes: DataFrame, node_url: str | None = None) -> DataFrame:
    """Code-at-a-block reads (``blockchain, address, block``) as JSON-RPC request rows."""
    body = F.format_string('{"jsonrpc":"2.0","method":"hmyv2_getCode","params":["%s",%d],"id":1}', F.col("address"), F.col("block"))
    return probes.select("blockchain", "address", "block", F.lit(node_url).cast("string").alias("url"), body.alias("payload"))


def parse_code(replies: DataFrame) -> DataFrame:
    """Code replies ``{"result": "0x..."}`` -> ``blockchain, address, block, code``; replies without a result give no row."""
    code = F.get_json_object("body", "$.result")
    return replies.select("blockchain", "address", "block", code.alias("code")).where(F.col("code").isNotNull())


def parse_native_balances(replies: DataFrame, decimals: int = NATIVE_DECIMALS) -> DataFrame:
    """Replies ``{"result": n}`` -> native-coin balance in whole coins; no reply gives null."""
    return replies.select("blockchain", "account_address", "target_time", "target_date", "block",
                          rpc_amount(F.col("body"), decimals).alias("balance"),
                          F.col("body").isNotNull().alias("answered"), "error")


def history_page_requests(pages: DataFrame, node_url: str | None, page_size: int = 1000) -> DataFrame:
    """Transaction-history page reads (``blockchain, address, page_index``) as JSON-RPC request rows."""
    body = F.format_string(
        '{"jsonrpc":"2.0","method":"%s","params":[{"address":"%s","pageIndex":%d,'
        '"pageSize":%d,"fullTx":true,"txType":"ALL","order":"DESC"}],"id":1}',
        F.lit(HISTORY_METHOD), F.col("address"), F.col("page_index"), F.lit(page_size))
    return pages.select("blockchain", "address", "page_index", F.lit(page_size).alias("page_size"),
                        F.lit(node_url).cast("string").alias("url"), body.alias("payload"))


def parse_history(replies: DataFrame, tx_schema: T.DataType = TX_SCHEMA) -> DataFrame:
    """Pages (``blockchain, address, page_index, body``) -> one row per transaction, typed by ``tx_schema`` in ``tx``."""
    txs = F.from_json(F.get_json_object("body", "$.result.transactions"), T.ArrayType(tx_schema))
    return replies.select("blockchain", "address", "page_index", F.posexplode(txs).alias("pos", "tx"))


def transactions_on_page(body: str) -> F.Column:
    """Number of transactions on a history page; null for a reply without any list of them."""
    return F.size(F.from_json(F.get_json_object(body, "$.result.transactions"), T.ArrayType(T.StringType())))
