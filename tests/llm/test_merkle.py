"""The manifest against a tree hashed in one place, and proofs against changed rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hourglass.llm.merkle import folded_root, manifest, row_digest, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int, block int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over these nodes, and each one's siblings on the way there."""
    siblings, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, at in zip(siblings, above, strict=True):
            own += [nodes[i] for i in range(at - at % 3, min(at - at % 3 + 3, len(nodes))) if i != at]
        above = [at // 3 for at in above]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def made_up_rows(counts: dict[str | None, int]) -> list[tuple]:
    rows = [(7 * i + 1000 * k, source, None if i % 5 == 0 else "en", i, None if i % 7 == 0 else f"é{i}\n" * (i % 4), "x", 1, 2)
            for k, (source, n) in enumerate(counts.items()) for i in range(n)]
    return rows


@pytest.mark.parametrize("counts", [{"a": 1}, {None: 4}, {"b": 26, None: 3, "ä": 1, "a": 40, "": 2}, {f"s{i}": i % 5 + 1 for i in range(31)}])
def test_manifest_equals_a_tree_hashed_in_one_place(spark, counts):
    rows = made_up_rows(counts)
    sources = sorted(counts, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [tree([leaf(r) for r in sorted(r for r in rows if r[1] == s)]) for s in sources]
    root, tops = tree([subroot for subroot, _ in subtrees])
    expected = {}
    for source, (subroot, siblings), top in zip(sources, subtrees, tops, strict=True):
        for r, own in zip(sorted(r for r in rows if r[1] == source), siblings, strict=True):
            expected[r[0]] = (leaf(r), subroot, root, digest(*own, *top), root)
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), height=1)
    got = found.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")), folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(rows)


def test_a_changed_row_leads_to_another_root(spark):
    documents = spark.createDataFrame(made_up_rows({"a": 30, "b": 5}), SCHEMA)
    changed = row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.translate("text", "\n", ""))
    found = manifest(documents, claimed=changed).withColumn("same", folded_root(F.col("claimed"), F.col("proof")) == F.col("root"))
    told = {r.doc_id for r in found.filter("not same").collect()}
    assert told == {r.doc_id for r in documents.filter("text like '%\n%'").collect()} and told


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(1, "a", "en", 1, "x", "", 1, 1)] * 2 + [(None, None, None, None, None, None, None, None)]
    found = manifest(spark.createDataFrame(rows, SCHEMA)).select("doc_id", folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert sorted(r[0] or 0 for r in found) == [0, 1, 1] and all(r[1] for r in found)
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
