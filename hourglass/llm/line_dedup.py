"""Removal of lines that occur again, word for word or nearly so, anywhere in the corpus.

Lines are compared without case, punctuation or spacing (ASCII); numbers count, as rows of a table may differ in nothing else. An edit of a word
breaks two pairs of neighbouring words at most. So where all pairs have one order and each line is listed under the first of its own, one more than its edits can break, any two lines
that are near enough meet under a pair. Rare pairs come first, which keeps those lists short, and most pairs are in one line alone. Edit similarity over words decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.components import link_in_blocks, link_through_buckets
from hourglass.llm.textbytes import mix, powers, text_slices, word_hashes
from hourglass.session import drop_shuffles, fresh_folder

RARITY_BITS = 18
RARITY_SAMPLE = 32
COMPARED = 1 << 21
PACKED = 1_000_000
WIDEST = 2048
CROWDED = 16
TOGETHER = 1 << 14

_U = np.uint64
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32

_FIELDS = "doc_id long, line int, key long, codes string"
_LISTED = np.dtype([("bucket", "<u4"), ("node", "<i8"), ("marks", "<u8"), ("words", "<u4")])
_AGAIN = _U(0xD6E8FEB86659FD93)


def _characters(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each line as a string with one character (of some 48,000) per word."""
    code = (words % _U(0xC000)).astype(np.int32) + 0x1000
    data = np.stack([0xE0 | code >> 12, 0x80 | code >> 6 & 63, 0x80 | code & 63], axis=1).astype(np.uint8)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer((offsets * 3).astype(np.int32)), pa.py_buffer(data.tobytes()))


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that has a word: its hash and its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                breaks = np.flatnonzero(data == 10)
                bounds = np.unique(np.concatenate([offsets, breaks + 1]))
                row = np.searchsorted(offsets, bounds[:-1], side="right") - 1
                words, starts = word_hashes(data, bounds, _PLAIN)
                number = np.arange(len(row)) - np.searchsorted(row, row)
                some = np.flatnonzero(np.diff(starts))
                if not len(some):
                    continue
                at, counts = starts[some], np.diff(starts)[some]
                place = np.arange(len(words)) - np.repeat(at, counts)
                key = mix(np.add.reduceat(words * powers(int(counts.max()) + 1)[place + 1], at))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row[some] + first)),
                        pa.array(number[some].astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        _characters(words, np.append(at, len(words))),
                    ],
                    [f.split()[0] for f in _FIELDS.split(", ")],
                )

    return documents.mapInArrow(run, _FIELDS)


def _pairs(codes: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words and marks of each line, line of each pair, hash of each pair of neighbouring words), by slices of the column.

    A line's marks are 64 bits, each telling whether an odd number of the line's words have it. No line is empty.
    """
    for first, data, offsets in text_slices(codes):
        high, middle, low = (data.reshape(-1, 3).astype(np.uint64) & _U(63)).T
        words = (high & _U(15)) << _U(12) | middle << _U(6) | low
        counts = np.diff(offsets) // 3
        line = np.repeat(np.arange(len(counts)), counts)
        marks = np.bitwise_xor.reduceat(_U(1) << (words * _AGAIN >> _U(58)), offsets[:-1] // 3)
        inside = np.flatnonzero(line[1:] == line[:-1])
        yield first, counts, marks, line[inside], mix((words[inside] << _U(16) | words[inside + 1]) + _U(1))


def _rarity(lines: DataFrame) -> tuple[np.ndarray, int]:
    """How common pairs are, by the low bits of their hash and a sample of lines, and about how many there are.

    It orders pairs, and any order finds the same lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for *_, pairs in _pairs(batch.column(0)):
                seen += np.bincount((pairs & _U(len(seen) - 1)).astype(np.int64), minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["slot", "n"])

    sample = lines.filter(F.pmod("key", F.lit(RARITY_SAMPLE)) == 0).select("codes")
    found = sample.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << RARITY_BITS, dtype=np.uint8)
    out[found.slot.to_numpy(np.int64)] = np.log2(found.n.to_numpy(float) + 1) * 4
    return out, int(found.n.sum()) * RARITY_SAMPLE


def _listings(lines: DataFrame, percent: int, rarity: np.ndarray, parts: int) -> DataFrame:
    """(part, rows): each line under its first pairs of words, one more than the edits to a near line can break, packed by part of all pairs."""

    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        part, rows = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(part, kind="stable")
        part, rows = part[order], rows[order]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array([rows[i:j].tobytes() for i, j in pairwise(cuts)], pa.binary())], ["part", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys, different = np.unique(batch.column(0).to_numpy(), return_index=True)
            for first, counts, marks, line, pairs in _pairs(batch.column(1).take(pa.array(different))):
                # A slice has fewer than 2**20 lines, so one number holds a pair's line, how common it is and 36 bits of its hash.
                rank = rarity[(pairs & _U(len(rarity) - 1)).astype(np.int64)].astype(np.uint64) << _U(36) | pairs >> _U(28)
                order = np.sort(line.astype(np.uint64) << _U(44) | rank)
                place = np.arange(len(order))
                new = np.ones(len(order), dtype=bool)
                new[1:] = order[1:] != order[:-1]
                again = place - np.maximum.accumulate(np.where(new, place, 0))  # a pair's second occurrence in a line is another pair
                starts = np.cumsum(counts - 1) - (counts - 1)
                listed = place - starts[line] <= 2 * (counts * (100 - percent) // percent)[line]
                line, bucket = line[listed], mix((order[listed] & _U((1 << 44) - 1)) + again[listed].astype(np.uint64) * _AGAIN)
                rows = np.empty(len(line), dtype=_LISTED)
                rows["bucket"], rows["node"], rows["marks"], rows["words"] = bucket & _U(0xFFFFFFFF), keys[first + line], marks[line], counts[line]
                held.append((((bucket >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64), rows))
                size += len(rows)
                if size >= PACKED:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    return lines.select("key", "codes").mapInArrow(run, "part long, rows binary")


def meetings(rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, crowd): pairs of lines listed under one pair of words that may be near, and the rows of buckets with too many such pairs.

    An edit changes two of a line's marks at most, so most lines that meet by chance are told apart by number of words and marks.
    """
    order = np.sort(rows["bucket"].astype(np.uint64) << _U(32) | np.arange(len(rows), dtype=np.uint64))
    same = order[1:] >> _U(32) == order[:-1] >> _U(32)
    rows = rows[(order[np.append(same, False) | np.append(False, same)] & _U(0xFFFFFFFF)).astype(np.int64)]
    rows = rows[np.lexsort((rows["node"], rows["bucket"]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows["bucket"][1:] != rows["bucket"][:-1]) | (rows["node"][1:] != rows["node"][:-1])
    rows = rows[new]
    node, marks, words = rows["node"], rows["marks"], rows["words"].astype(np.int64)
    _, bucket, sizes = np.unique(rows["bucket"], return_inverse=True, return_counts=True)
    ends, found = np.cumsum(sizes)[bucket], np.where(sizes > WIDEST, CROWDED * sizes + 1, 0)
    left, a, b, step = np.arange(len(rows)), [], [], 0
    while len(left):
        step += 1
        left = left[(left + step < ends[left]) & (found <= CROWDED * sizes)[bucket[left]]]
        other = left + step
        most = (100 - percent) * np.maximum(words[left], words[other]) // 100
        near = (abs(words[left] - words[other]) <= most) & (np.bitwise_count(marks[left] ^ marks[other]) <= 2 * most)
        a.append(left[near])
        b.append(other[near])
        found += np.bincount(bucket[a[-1]], minlength=len(found))
    a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (a, b))
    crowded = (found > CROWDED * sizes)[bucket]
    return node[a[~crowded[a]]], node[b[~crowded[a]]], rows[crowded]


def _meetings(lines: DataFrame, percent: int) -> DataFrame:
    """(bucket, a, b): pairs of lines that may be near, a < b, and, without b, the members of crowded buckets."""
    rarity, pairs = _rarity(lines)
    parts = max(2 * lines.sparkSession.sparkContext.defaultParallelism, pairs // PACKED)

    def meet(x: pd.DataFrame) -> pd.DataFrame:
        a, b, crowd = meetings(np.frombuffer(b"".join(x.rows), dtype=_LISTED), percent)
        pairs = pd.DataFrame({"a": a, "b": b}).drop_duplicates().astype("Int64")
        members = pd.DataFrame({"bucket": int(x.part.iloc[0]) << 32 | crowd["bucket"].astype(np.int64), "a": crowd["node"]}).astype("Int64")
        return pd.concat([pairs, members]).reindex(columns=["bucket", "a", "b"]).astype("Int64")

    return _listings(lines, percent, rarity, parts).groupBy("part").applyInPandas(meet, "bucket long, a long, b long")


def edit_distance(a: str, b: str) -> int:
    """Edits between two strings, with a column of the table of distances held as the bits of whole numbers."""
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, len(a) - 1
    up, down, distance = every, 0, len(a)
    for c in b:
        equal = places.get(c, 0)
        level = (((equal & up) + up) ^ up) | equal
        right_up, right_down = (down | ~(level | up)) & every, up & level
        distance += (right_up >> last & 1) - (right_down >> last & 1)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        equal |= down
        up, down = (right_down | ~(equal | right_up)) & every, right_up & equal & every
    return distance


def edit_distances(lines: list[str], others: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edits between lines[a] and others[b] for many pairs at once, as ``edit_distance`` counts them; lines[a] have 1 to 64 characters."""

    def table(texts: list[str], used: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros((len(texts), width), dtype="<u2")
        for i in np.unique(used).tolist():
            out[i, : len(texts[i])] = np.frombuffer(texts[i].encode("utf-16-le"), dtype="<u2")
        return out

    lengths, ends = np.array([len(x) for x in lines])[a], np.array([len(x) for x in others])[b]
    rows, columns = table(lines, a, 64), table(others, b, int(ends.max(initial=0)))
    distances = lengths.copy()
    for first in range(0, len(a), TOGETHER):
        part = slice(first, first + TOGETHER)
        x, y, last, distance = rows[a[part]], columns[b[part]], (lengths[part] - 1).astype(np.uint64), distances[part]
        up, down = np.full(len(x), ~_U(0)), np.zeros(len(x), dtype=np.uint64)
        for k in range(int(ends[part].max())):
            equal = np.packbits(x == y[:, k, None], axis=1, bitorder="little").view("<u8")[:, 0]
            level = (((equal & up) + up) ^ up) | equal
            right_up, right_down = down | ~(level | up), up & level
            distance += ((right_up >> last & _U(1)).astype(np.int64) - (right_down >> last & _U(1)).astype(np.int64)) * (k < ends[part])
            right_up, right_down = right_up << _U(1) | _U(1), right_down << _U(1)
            equal = equal | down
            up, down = right_down | ~(equal | right_up), right_up & equal
    return distances


def _pair_sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(line, pair) of the distinct pairs of neighbouring words of each line; a line of one word or none stands as one pair."""
    lengths = np.array([len(x) for x in lines])
    words = np.frombuffer("".join(lines).encode("utf-16-le"), dtype="<u2").astype(np.int64)
    line = np.repeat(np.arange(len(lines)), lengths)
    inside, short = np.flatnonzero(line[1:] == line[:-1]), np.flatnonzero(lengths < 2)
    alone = np.array([ord(lines[i] or "\0") for i in short.tolist()], dtype=np.int64)
    found = np.unique(np.concatenate([line[inside] << 32 | words[inside] << 16 | words[inside + 1], short << 32 | alone]))
    return found >> 32, found & 0xFFFFFFFF


def near_lines(members: pd.DataFrame, probes: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """For each probe, one link to each other component among the members that has a line near it.

    An edit breaks two pairs of neighbouring words at most, so only lines that share enough of them are compared. ``percent`` is 80 or more.
    """
    lines, others = members.codes.tolist(), probes.codes.tolist()
    owner, pair = _pair_sets(lines)
    probe, wanted = _pair_sets(others)
    sizes, probe_sizes = np.bincount(owner, minlength=len(lines)), np.bincount(probe, minlength=len(others))
    lengths, probe_lengths = np.array([len(x) for x in lines]), np.array([len(x) for x in others])
    components, probe_components = members.component.to_numpy(), probes.component.to_numpy()
    nodes, probe_nodes = members.node.tolist(), probes.node.tolist()
    order = np.argsort(pair, kind="stable")
    owner, pair = owner[order], pair[order]
    low, high = np.searchsorted(pair, wanted, "left"), np.searchsorted(pair, wanted, "right")
    work = np.cumsum(np.bincount(probe, high - low, minlength=len(others)) + len(lines)) // COMPARED
    cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(others)]
    found = []
    for first, end in pairwise(cuts):
        part = slice(*np.searchsorted(probe, [first, end]))
        n, start = (high - low)[part], low[part]
        hits = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(np.repeat(probe[part] - first, n) * len(lines) + owner[hits], minlength=1)
        cells = np.flatnonzero(both)
        both, a, b = both[cells], cells // len(lines) + first, cells % len(lines)
        most = (100 - percent) * np.maximum(probe_lengths[a], lengths[b]) // 100
        near = (both >= np.maximum(probe_sizes[a], sizes[b]) - 2 * most) & (abs(probe_lengths[a] - lengths[b]) <= most) & (probe_components[a] != components[b])
        near = np.flatnonzero(near)
        near = near[np.lexsort((-both[near], a[near]))]
        short = (lengths[b[near]] > 0) & (lengths[b[near]] <= 64)
        edits = np.full(len(near), -1)
        edits[short] = edit_distances(lines, others, b[near[short]], a[near[short]])
        far = edits > most[near]
        near, edits = near[~far], edits[~far]
        joined = set()
        for i, j, known, allowed in zip(a[near].tolist(), b[near].tolist(), edits.tolist(), most[near].tolist(), strict=True):
            if (i, components[j]) not in joined and (known >= 0 or edit_distance(others[i], lines[j]) <= allowed):
                joined.add((i, components[j]))
                found.append((probe_nodes[i], nodes[j]))
    return found


def _near_groups(lines: DataFrame, percent: int) -> DataFrame:
    """(key, component) of lines that are linked to another."""
    met = _meetings(lines, percent).checkpoint()
    pairs, members = met.filter("b is not null").select("a", "b"), met.filter("b is null").select("bucket", F.col("a").alias("node"))
    wanted = met.select(F.explode(F.array("a", "b")).alias("key")).filter("key is not null").distinct()
    codes = lines.select("key", "codes").join(wanted, "key", "left_semi").groupBy("key").agg(F.min("codes").alias("codes")).checkpoint()

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda s: codes.select(F.col("key").alias(s), F.col("codes").alias(f"codes_{s}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        longer, shorter = (f(F.char_length("codes_a"), F.char_length("codes_b")) for f in (F.greatest, F.least))
        both = both.withColumn("most", F.floor((100 - percent) * longer / 100).cast("int"))
        return both.filter((longer - shorter <= F.col("most")) & F.expr("levenshtein(codes_a, codes_b, most) >= 0")).select("a", "b")

    def settle(mixed: DataFrame) -> DataFrame:
        return link_in_blocks(mixed, codes.withColumnRenamed("key", "node"), lambda members, probes: near_lines(members, probes, percent))

    return link_through_buckets(members, confirm, settle, pairs).withColumnRenamed("node", "key")


def drop_repeated_lines(documents: DataFrame, percent: int = 90) -> DataFrame:
    """(doc_id, n_lines, n_removed, text): texts without lines that an earlier line repeats.

    Lines end with a line feed. Two lines link where they are equal word for word, or where the edits between their words are at most
    100 - ``percent`` in a hundred of the longer one's words; of each connected group, the first occurrence by doc_id and line stays. Lines
    without letters or digits always stay. A null text stays null, with 0 lines. doc_id must tell rows apart; rows without one are left out.
    ``percent`` is 80 or more: below that, edits can break every pair of words in a short line.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").filter("doc_id is not null")
    folder = fresh_folder(spark, "lines")
    _lines(documents).write.parquet(folder)
    lines = spark.read.schema(_FIELDS).parquet(folder)
    with drop_shuffles(spark):
        groups = _near_groups(lines.filter(F.char_length("codes") * (100 - percent) >= percent), percent)  # shorter lines are near equal ones alone
        distinct = lines.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first")).checkpoint()
    placed = distinct.join(groups, "key", "left").select("key", "n", "first", F.coalesce("component", "key").alias("component"))
    kept = placed.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n_all")).filter("n_all > 1").drop("n_all")
    again = lines.select("doc_id", "line", "key").join(placed.join(kept, "component").select("key", "kept"), "key")
    again = again.filter(F.struct("doc_id", "line") != F.col("kept")).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            rows = []
            for doc_id, text, drop in zip(x.doc_id, x.text, x.lines, strict=True):
                parts = [] if text is None else _split(text)
                gone = set() if drop is None else set(drop.tolist())
                kept = None if text is None else "".join(p for i, p in enumerate(parts) if i not in gone)
                rows.append((doc_id, len(parts), len(gone), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_lines", "n_removed", "text"])

    return documents.join(again, "doc_id", "left").mapInPandas(cut, "doc_id long, n_lines int, n_removed int, text string")


def _split(text: str) -> list[str]:
    """Lines with their line feeds."""
    parts = text.split("\n")
    return [p + "\n" for p in parts[:-1]] + ([parts[-1]] if parts[-1] else [])
