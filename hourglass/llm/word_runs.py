"""Passages of a text that repeat themselves at once, like a phrase said again and again, and texts without the repeats.

A run is a stretch of consecutive words in which words one period apart are equal, at least two periods long, that no neighbouring word
extends. Runs are found with a dictionary of basic factors: every stretch of 4, 8, 16 ... words gets a name, made from the names of its
halves, so equal stretches of one text have equal names. Occurrences of a name that follow each other within half its length lie one
period apart, as an arithmetic progression. That difference proposes short periods. Longer ones, from one to two lengths, are proposed by
the distance of each occurrence to the first ones of the progressions before and after it: at a run's start, the occurrence there or the
one a period later begins its progression, as otherwise the run would begin earlier. Proposals are extended both ways by comparing names.

Only stretches that occur again in their text get a name, so plain prose costs little more than hashing its words. Names are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourglass.llm.textbytes import mix, text_slices, word_hashes

_U = np.uint64
_AS_IS = np.arange(256, dtype=np.uint8)
_LEFT, _RIGHT = _U(0x9FB21C651E98DF25), _U(0xC2B2AE3D27D4EB4F)


def _pairs(names: np.ndarray, step: int) -> np.ndarray:
    """Names of the stretches made of a named one and the one ``step`` words later; 0 where either has no name."""
    out = np.zeros_like(names)
    if step < len(names):
        left, right = names[:-step], names[step:]
        out[:-step] = np.where((left != 0) & (right != 0), mix(left * _LEFT + mix(right + _RIGHT)) | _U(1), _U(0))
    return out


def _proposals(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places that share a name with another one, and (place, period) of the periods that occurrences of this size propose."""
    places = np.flatnonzero(names)
    places = places[np.argsort(names[places], kind="stable")]
    same = names[places[1:]] == names[places[:-1]]
    again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    places, same = places[again], np.concatenate([[False], same])[again]  # same: as the one before
    if len(places) == 0:
        return places, places, places
    gaps = np.diff(places, prepend=places[0])
    close = same & (gaps <= size // 2)
    starts, periods = [places[close] - gaps[close]], [gaps[close]]
    group = np.cumsum(~same)
    first = np.flatnonzero(~close)  # beginnings of progressions, over half a size apart within a group
    own = np.cumsum(~close) - 1
    for step in (-3, -2, -1, 1, 2, 3):
        at = own + step
        there = (at >= 0) & (at < len(first))
        other = first[np.where(there, at, 0)]
        distance = np.abs(places[other] - places)
        good = there & (group[other] == group) & (distance >= size) & (distance < 2 * size)
        starts.append(np.minimum(places, places[other])[good])
        periods.append(distance[good])
    return places, np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, rows: np.ndarray, shortest: int = 12) -> np.ndarray:
    """(start, length, period) of every run of ``shortest`` words or more in texts whose words begin at ``rows``; ``shortest`` is 11 or more."""
    row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    levels = [mix(words + mix(row + _LEFT)) | _U(1)]  # texts share no names
    starts, periods = [], []
    while levels[-1].any():
        size = 1 << (len(levels) - 1)
        if size >= 4:
            places, start, period = _proposals(levels[-1], size)
            # Short periods show at size 8: a run of 12 words holds any 8 of its first words again up to 4 words later.
            good = (period >= 4) | (size == 8)
            starts.append(start[good])
            periods.append(period[good])
            named = np.zeros_like(levels[-1])
            named[places] = levels[-1][places]
            levels[-1] = named
        levels.append(_ends_cut(_pairs(levels[-1], size), rows, 2 * size))
    found = np.unique(np.concatenate([*periods, rows[:0]]) * len(words) + np.concatenate([*starts, rows[:0]]))
    if len(found) == 0:
        return np.zeros((0, 3), dtype=np.int64)
    follows = np.concatenate([[False], np.diff(found) == 1])  # proposes the same run as the one before
    period, start = np.divmod(found[~follows], len(words))
    begin, end = start.copy(), start.copy()
    for k in range(len(levels) - 1, -1, -1):
        names = np.concatenate([levels[k], np.zeros(1, dtype=np.uint64)])
        at = lambda place, names=names: names[np.clip(place, -1, len(names) - 1)]
        left, right = at(end), at(end + period)
        end = end + np.where((left != 0) & (left == right), 1 << k, 0)
        before = begin - (1 << k)
        left, right = at(before), at(before + period)
        begin = np.where((before >= 0) & (left != 0) & (left == right), before, begin)
    length = end - begin + period
    runs = np.stack([begin, length, period], axis=1)[(length >= shortest) & (length >= 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period proposes the same stretch again; the smallest period comes first.
    repeated = np.concatenate([[False], (np.diff(runs[:, :2], axis=0) == 0).all(axis=1)]) if len(runs) else np.zeros(0, dtype=bool)
    runs = runs[~repeated]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _ends_cut(names: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Takes names from stretches that would reach beyond their text."""
    last = np.repeat(rows[1:], np.diff(rows))
    names[np.arange(len(names)) + size > last] = 0
    return names


def collapse_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """(doc_id, runs, text): every run of whole texts, and the words outside of repeats joined by single spaces.

    ``runs`` is an array of (start, length, period) in words from 0, by start and then period. Of each run, the words after its first
    period go. Words are what stands between ASCII white space, and case counts. A null, empty
    or white text has no runs and an empty text. Repeated rows give a row each, and other columns are not read. Memory follows the longest
    text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words, rows = word_hashes(data, offsets, _AS_IS)
                runs = find_runs(words, rows, shortest)
                row = np.searchsorted(rows, runs[:, 0], side="right") - 1
                bounds = np.searchsorted(row, np.arange(len(rows)))
                whole, texts, lists = data.tobytes(), [], []
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    parts = whole[a:b].split()
                    own = runs[bounds[k] : bounds[k + 1]] - np.array([rows[k], 0, 0])
                    if len(own):
                        edges = np.zeros(len(parts) + 1, dtype=np.int64)
                        np.add.at(edges, own[:, 0] + own[:, 2], 1)
                        np.add.at(edges, own[:, 0] + own[:, 1], -1)
                        parts = [parts[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                    texts.append(b" ".join(parts).decode())
                    lists.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(lists, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
