"""Exact removal of byte passages that occur more than once.

Every window of bytes has an anchor that depends on its content alone, so equal windows meet under equal anchors, wherever their documents lie. Runs
of windows with one anchor are counted; a run whose very text occurs again is repeated as it stands. Where
different texts share an anchor, suffix arrays over them tell which of their windows are repeated. The texts of a frequent anchor are
first dealt out by more of what equal windows have in common, so no suffix array has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.suffix_array import longest_repeats
from hourglass.llm.textbytes import mix, powers, text_slices
from hourglass.session import fresh_folder

GRAM = 32
LONGEST = 4_000_000
SHARD_BYTES = 1_000_000

_U = np.uint64
_BASE = _U(0xC2B2AE3D27D4EB4F)
_BYTE = mix(np.arange(257, 513, dtype=np.uint64))
_INVERSE = _U(pow(int(_BASE), -1, 2**64))
_PLACE = _U(22)  # bits for a place within a run of windows

_PIECE = "anchor long, digest long, windows int, text binary, key long, low int, high int, offset int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes from each byte on."""
    hashes, width = _BYTE[data], 1
    while width < GRAM:
        hashes = hashes[:-width] * powers(width + 1, _BASE)[width] + hashes[width:]
        width *= 2
    return mix(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbouring values from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchor_places(grams: np.ndarray, length: int) -> np.ndarray:
    """Where the anchor of each window is: its gram with the least hash, the first of equal ones."""
    ranked = (grams & ~_U((1 << int(_PLACE)) - 1)) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_minimum(ranked, length - GRAM + 1) & _U((1 << int(_PLACE)) - 1)).astype(np.int64)


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, windows, anchor): runs of neighbouring windows of ``length`` bytes that share their anchor.

    Equal windows have equal anchors at equal places.
    """
    grams = gram_hashes(data)
    place = anchor_places(grams, length)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return starts, np.diff(starts, append=len(place)), grams[place[starts]]


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, doc_id, start, windows) of every run in every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found = []
                for row in np.flatnonzero(np.diff(offsets) >= length):
                    text = data[offsets[row] : offsets[row + 1]]
                    for low in range(0, len(text) - length + 1, LONGEST):
                        part = text[low : low + LONGEST + length - 1]
                        starts, windows, anchors = anchored_runs(part, length)
                        values = mix(_BYTE[part] + _U(1))
                        sums = np.concatenate([[_U(0)], np.cumsum(values * powers(len(part), _BASE), dtype=np.uint64)])
                        ends = starts + windows + length - 1
                        digest = mix((sums[ends] - sums[starts]) * powers(len(part), _INVERSE)[starts]) + windows.astype(np.uint64)
                        found.append((anchors, digest, np.full(len(starts), row + first), starts + low, windows))
                if found:
                    anchors, digest, rows, starts, windows = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchors.view(np.int64)),
                            pa.array(digest.view(np.int64)),
                            batch.column(0).take(pa.array(rows)),
                            pa.array(starts),
                            pa.array(windows.astype(np.int32)),
                        ],
                        ["anchor", "digest", "doc_id", "start", "windows"],
                    )

    return documents.mapInArrow(run, "anchor long, digest long, doc_id long, start long, windows int")


def _packed(documents: DataFrame) -> DataFrame:
    """(doc_id, text): UTF-8 texts compressed better than a shuffle does it, as they are most of what is sent. Null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack(t or b"") for t in texts], pa.binary())], ["doc_id", "text"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, text binary")


def _unpacked(text: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text)


def _texts(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, windows, text) of the wanted runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                rows = []
                for packed, runs in zip(*(batch.column(k).slice(first, 64).to_pylist() for k in (0, 1)), strict=True):
                    text = _unpacked(packed)
                    rows += [{**r, "text": text[r["start"] : r["start"] + r["windows"] + length - 1]} for r in runs]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("windows", pa.int32()), ("text", pa.binary())])
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "digest", "start", "windows")).alias("runs"))
    texts = _packed(documents).join(by_document, "doc_id")
    return texts.select("text", "runs").mapInArrow(run, "anchor long, digest long, windows int, text binary")


def _halves(pieces: DataFrame, length: int) -> DataFrame:
    """Each piece as two, by how far into a window the anchor is (``low`` to ``high`` bytes).

    All windows of a half have more than the anchor in common with any equal window: the bytes that every such place of the anchor
    covers. Their hash is the half's ``key``, so equal windows stay together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text, middle = r["text"], (r["low"] + r["high"]) // 2
                place = int(anchor_places(gram_hashes(np.frombuffer(text, dtype=np.uint8)), length)[0])
                for low, high in ((r["low"], middle), (middle + 1, r["high"])):
                    first, last = max(0, place - high), min(r["windows"] - 1, place - low)
                    if low <= high and first <= last:
                        common = hashlib.blake2b(text[place - low : place - high + length] + bytes(f"{low} {high}", "ascii"), digest_size=8).digest()
                        half = {"key": int.from_bytes(common, "little", signed=True), "low": low, "high": high, "offset": r["offset"] + first}
                        rows.append({**r, **half, "windows": last - first + 1, "text": text[first : last + length]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in _PIECE.split(", ")])
    return pieces.select(schema.names).mapInArrow(run, _PIECE)


def _frequent_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The same as ``_sorted_repeats`` for texts of anchors that have more than a shard's bytes."""
    whole = {"key": F.col("anchor"), "low": F.lit(0), "high": F.lit(length - GRAM), "offset": F.lit(0)}
    large, found = texts.withColumns(whole), []
    for _ in range((length - GRAM).bit_length()):
        pieces = _halves(large, length).checkpoint()
        bytes_ = pieces.groupBy("key").agg(F.sum(F.length("text")).alias("bytes"))
        over = bytes_.filter(F.col("bytes") > SHARD_BYTES).select("key").checkpoint()
        small = pieces.join(over, "key", "left_anti")
        size = small.agg(F.sum(F.length("text"))).first()[0] or 0
        found.append(_sorted_repeats(small, 1 + size // SHARD_BYTES, length, "key"))
        large = pieces.join(over, "key")
        if over.isEmpty():
            break
    # What is still large has been cut to single windows, all equal to the others under their key.
    found.append(large.select("anchor", "digest", F.col("offset").alias("first"), "windows"))
    return reduce(DataFrame.unionByName, found)


def _sorted_repeats(texts: DataFrame, shards: int, length: int, key: str = "anchor") -> DataFrame:
    """(anchor, digest, first, windows): stretches of windows of different texts that occur again, by a suffix array per shard.

    Texts with one ``key`` share a shard. ``offset``, where there is one, tells how many windows of its run are before a text.
    """

    def search(x: pd.DataFrame) -> pd.DataFrame:
        sizes = x.text.map(len).to_numpy()
        symbols = np.frombuffer(b"\0".join([*x.text, b""]), dtype=np.uint8).astype(np.uint16) + 2
        begins = np.cumsum(sizes + 1) - sizes - 1
        symbols[begins + sizes] = 1  # ends a text
        repeated = longest_repeats(np.append(symbols, 0), length)[:-1] >= length
        repeated &= np.arange(len(symbols)) <= np.repeat(begins + sizes - length, sizes + 1)  # within one text
        edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
        first, last = edges[::2], edges[1::2]
        owner = np.searchsorted(begins, first, side="right") - 1
        before = x.offset.to_numpy()[owner] if "offset" in x else 0
        return pd.DataFrame(
            {"anchor": x.anchor.to_numpy()[owner], "digest": x.digest.to_numpy()[owner], "first": first - begins[owner] + before, "windows": last - first}
        )

    groups = texts.groupBy(F.pmod(F.xxhash64(key), F.lit(shards)).alias("shard"))
    return groups.applyInPandas(search, "anchor long, digest long, first int, windows int")


def cut_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without bytes covered by a repeated ``length``-byte string.

    A string is repeated if it also starts anywhere else, in the same document or another; all is judged on the texts as given, and strings never
    reach across documents. ``n_spans`` counts runs of removed bytes and ``kept`` holds the rest as binary, since a cut can
    fall inside a character. Null and short texts stay whole (null as empty). doc_id must tell rows apart; rows without one are left out.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").filter("doc_id is not null")
    folder = fresh_folder(spark, "passage-runs")
    _runs(documents, length).write.parquet(folder)
    every = spark.read.schema("anchor long, digest long, doc_id long, start long, windows int").parquet(folder)
    # Most anchors occur once, and such a run can't be repeated. Anchors are counted alone, so that only the others' runs travel on.
    again = every.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    runs = every.join(again, "anchor", "left_semi").checkpoint()

    kinds = runs.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("one"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("texts"))
    shared = kinds.join(anchors, "anchor").select("anchor", "digest", "n", "texts", "one.*").checkpoint()
    copies = shared.filter("n > 1").select("anchor", "digest", F.lit(0).alias("first"), "windows")
    unlike = shared.filter("texts > 1")
    size = unlike.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    frequent = unlike.groupBy("anchor").agg(F.sum(F.col("windows") + length).alias("bytes")).filter(F.col("bytes") > SHARD_BYTES).select("anchor").checkpoint()
    # Texts are cut out once, as each time would send all documents around again.
    pieces = fresh_folder(spark, "passage-texts")
    _texts(documents, unlike, length).write.parquet(pieces)
    texts = spark.read.schema("anchor long, digest long, windows int, text binary").parquet(pieces)
    sorted_ = _sorted_repeats(texts.join(frequent, "anchor", "left_anti"), 1 + size // SHARD_BYTES, length)
    if not frequent.isEmpty():
        sorted_ = sorted_.unionByName(_frequent_repeats(texts.join(frequent, "anchor", "left_semi"), length))
    once = unlike.filter("n = 1").select("anchor", "digest")
    repeats = copies.unionByName(sorted_.join(once, ["anchor", "digest"], "left_semi"))

    spans = (
        runs.drop("windows")
        .join(repeats, ["anchor", "digest"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), "windows")).alias("spans"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            rows = []
            for doc_id, packed, found in zip(x.doc_id, x.text, x.spans, strict=True):
                text = _unpacked(packed)
                if found is None:
                    rows.append((doc_id, len(text), 0, 0, text))
                    continue
                kept, end, removed, n = [], 0, 0, 0
                for start, windows in sorted((s["start"], s["windows"]) for s in found):
                    stop = start + windows + length - 1
                    if start > end or n == 0:
                        kept.append(text[end:start])
                        n, removed, end = n + 1, removed + stop - start, stop
                    elif stop > end:
                        removed, end = removed + stop - end, stop
                rows.append((doc_id, len(text), removed, n, b"".join([*kept, text[end:]])))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _packed(documents).join(spans, "doc_id", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
