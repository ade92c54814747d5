"""Runs of repeated words against a plain search over all periods."""

import random

import numpy as np
import pytest

from hourglass.llm.textbytes import mix
from hourglass.llm.word_runs import collapse_runs, find_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of 12 words or more, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(12, 2 * period):
                found.setdefault((i, length), period)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(r: random.Random) -> list[int]:
    """Words from few kinds, so that runs of all sorts overlap: random ones, repeated pieces, Fibonacci words, seams of short periods."""
    kind = r.randrange(4)
    if kind == 0:
        return [r.randrange(r.randint(1, 3)) for _ in range(r.randint(0, 200))]
    if kind == 1:
        return [w for _ in range(r.randint(1, 6)) for w in ([r.randrange(2) for _ in range(r.randint(1, 30))] * 5)[: r.randint(1, 90)]]
    if kind == 2:
        a, b = [0], [0, 1]
        for _ in range(r.randint(3, 10)):
            a, b = b, b + a
        return b
    return ([0, 1] * 20)[: r.randint(1, 40)] + ([0, 1] * 20)[r.randint(0, 1) :]


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_those_of_a_search_over_all_periods(seed):
    r = random.Random(seed)
    for _ in range(25):
        texts = [made_up_words(r) for _ in range(5)]
        rows = np.cumsum([0, *map(len, texts)])
        found = find_runs(mix(np.array([w + 1 for t in texts for w in t], dtype=np.uint64)), rows)
        assert found.tolist() == [[s + a, n, p] for t, a in zip(texts, rows.tolist(), strict=False) for s, n, p in all_runs(t)]


def test_texts_lose_what_follows_a_first_period(spark):
    chant = "we want more \t" * 5
    texts = {
        1: None, 2: "", 3: " \n ", 4: "no repeats here", 5: f"so\n{chant}and then", 6: "ha " * 11, 7: "ha " * 12, 8: "Ha ha " * 6,
        9: "naïve 🙂 " * 8 + chant, 10: "a b " * 100_000,
    }
    rows = [(i, t, "clash", 1) for i, t in texts.items()] + [(5, texts[5], "clash", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(2)
    found = collapse_runs(documents).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        if len(words) < 1000:
            assert [tuple(run) for run in row.runs] == all_runs(words)
        dropped = {i for run in row.runs for i in range(run.start + run.period, run.start + run.length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    kept = {row.doc_id: row.text for row in found}
    assert kept[5] == "so we want more and then" and kept[7] == "ha" and kept[8] == "Ha ha" and kept[10] == "a b"
    assert collapse_runs(documents.limit(0)).collect() == []
