"""Remote questions whose next step depends on earlier answers, asked round by round.

Each round plans from the landed answers what to ask next, sends all of it at once from executors, and appends the answers to the landed
table. Searches halve all of their ranges together, and pagers read one page of every history. As a plan sees only what has landed, a
run that stops at any point goes on from there and repeats no answered question.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourglass.sources import remote
from hourglass.sources.fetch import fetch_responses
from hourglass.sources.sinks import path_exists


def ask_in_rounds(spark: SparkSession, landed: str, first: DataFrame, plan: Callable[[DataFrame], DataFrame],
                  answers: Callable[[DataFrame], DataFrame], transport: remote.Transport, attempts: int = 3,
                  pause_sec: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Ask until ``plan`` has no more questions, and return the whole landed table.

    ``landed`` is the folder of the answers; ``first`` holds those known before, which are landed if the folder is new. ``plan`` turns
    landed rows into requests (``url``, ``payload`` and what tells them apart), ``answers`` turns their replies into rows to land. A
    question without a usable reply is asked again next round. A round that brings no answer at all ends the call with a warning; what
    is still open is what ``plan`` says, and a later call resumes it.
    """
    if not path_exists(spark, landed):
        first.write.parquet(landed)
    schema = first.schema
    while True:
        known = spark.read.schema(schema).parquet(landed)
        requests = plan(known).checkpoint()
        if requests.isEmpty():
            return known
        replies = fetch_responses(requests, transport, attempts, pause_sec, partitions).checkpoint()
        new = answers(replies).select(*schema.names)
        if new.isEmpty():
            sample = replies.select("payload", "error").first()
            warnings.warn(f"no usable answer to {replies.count()} requests, such as {sample['payload']}: {sample['error']}", stacklevel=2)
            return known
        new.write.mode("append").parquet(landed)
