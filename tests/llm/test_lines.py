"""Comparison of lines by edits, against the plain table of distances."""

import random

import numpy as np
import pandas as pd

from hourglass.llm import line_dedup
from hourglass.llm.line_dedup import edit_distance, edit_distances, meetings, near_lines


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(r: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        at = r.randrange(len(line) + 1)
        line = line[:at] + r.choice(["", chr(r.randint(0x1000, 0x1020))]) + line[at + r.randint(0, 1) :]
    return line


def test_edit_distance_equals_the_plain_table():
    r = random.Random(1)
    for _ in range(400):
        a = "".join(chr(r.randint(0x1000, 0x1004)) for _ in range(r.randint(0, 90)))
        b = changed(r, a, r.randint(0, 12))
        assert edit_distance(a, b) == plain_distance(a, b)


def test_near_lines_joins_the_components_that_have_a_near_line():
    r = random.Random(2)
    bases = ["".join(chr(r.randint(0x1000, 0x1020)) for _ in range(n)) for n in (1, 2, 9, 10, 25, 60)]
    lines = [changed(r, b, r.randint(0, 7)) for b in bases for _ in range(12)]
    table = pd.DataFrame({"node": range(len(lines)), "component": [i % 20 for i in range(len(lines))], "codes": lines})
    near = lambda a, b: 10 * plain_distance(a, b) <= max(len(a), len(b))
    expected = {(i, j % 20) for i, a in enumerate(lines) for j, b in enumerate(lines) if i % 20 != j % 20 and near(a, b)}
    found = near_lines(table, table, 90)
    assert {(a, b % 20) for a, b in found} == expected and len(found) == len(expected)
    assert all(near(lines[a], lines[b]) for a, b in found)


def test_edit_distances_of_many_pairs_equal_the_plain_table():
    r = random.Random(3)
    lines = ["".join(chr(r.randint(0x1000, 0x1004)) for _ in range(r.choice([1, 9, 30, 63, 64]))) for _ in range(40)]
    others = ["", *(changed(r, x, r.randint(0, 9)) for x in lines)]
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(lines)), np.arange(len(others))))
    assert edit_distances(lines, others, a, b).tolist() == [plain_distance(lines[i], others[j]) for i, j in zip(a, b, strict=True)]


def test_lines_alone_under_their_pairs_are_dropped_and_crowded_pairs_kept_whole():
    rows = np.array([(1, 10, 0b11, 10), (1, 11, 0b110, 10), (1, 11, 0b110, 10), (1, 12, 0b11111100, 10), (2, 10, 0b11, 10), (3, 13, 0, 10)], dtype=line_dedup._LISTED)
    a, b, crowd = meetings(rows, 90)
    assert (a.tolist(), b.tolist(), len(crowd)) == ([10], [11], 0)
    group = np.array([(7, i, 0, 10) for i in range(2 * line_dedup.CROWDED + 5)], dtype=line_dedup._LISTED)
    a, b, crowd = meetings(np.concatenate([rows, group]), 90)
    assert (a.tolist(), b.tolist()) == ([10], [11]) and crowd["node"].tolist() == group["node"].tolist()
