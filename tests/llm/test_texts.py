"""Text operators against plain versions, on small rows that include nulls, empty texts, copies and very long words."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourglass.llm import repeated_passages
from hourglass.llm.language import detect_languages
from hourglass.llm.language_model import score_documents
from hourglass.llm.line_dedup import drop_repeated_lines
from hourglass.llm.near_duplicates import near_duplicate_groups
from hourglass.llm.packing import encode, encoder, pack_documents, plan_packing
from hourglass.llm.repeated_passages import cut_repeats
from hourglass.llm.sentence_pieces import Pieces, decode_ids, encode_texts
from hourglass.llm.sharding import byte_shards

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SAME_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, node string, n int, bucket int"


def made_up_texts() -> list[str | None]:
    """Random words with exact copies, near copies, shared passages and odd texts."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeàß") for _ in range(r.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base = [text(r.randint(40, 200)) for _ in range(25)]
    near = []
    for t in base[:12]:
        for edits in (1, 2, 5):
            words = t.split()
            for _ in range(edits):
                words[r.randrange(len(words))] = word()
            near.append(" ".join(words))
    shared = text(60)
    passages = [f"{text(20)}\n{shared}\n{text(30)}" for _ in range(6)]
    odd = [None, "", " \t\n", "one", "One", "two words", "x" * 30_000, "ab" * 300, "1234  ... 🙂\n\n\n", base[0], base[0], base[3].upper()]
    return base + near + passages + odd


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), start=1))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "clash", 1, 2) for i, t in texts.items()], SCHEMA).repartition(3)


OPERATORS = {
    "packing": lambda d: pack_documents(d, TOKENIZER),
    "near duplicates": near_duplicate_groups,
    "language": lambda d: detect_languages(d, F.lit(True)),
    "lines": drop_repeated_lines,
    "sentence pieces": lambda d: encode_texts(d, PIECES),
    "language model": lambda d: score_documents(d, F.lit(True)),
    "shards": byte_shards,
    "passages": cut_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_null_texts_alone_give_a_row_each(spark, name):
    rows = OPERATORS[name](spark.createDataFrame([(1, None, None, None, None, None), (2, None, None, None, None, None)], SCHEMA)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2]


def test_packing_keeps_every_token_in_order(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SAME_TOKENIZER)
    pieces = pack_documents(documents, TOKENIZER, 256).toPandas()
    for doc_id, text in texts.items():
        ids = b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() * 4 == len(ids)
        assert all(own.length.iloc[1:] == 256)
        assert [zlib.crc32(ids[4 * a : 4 * (a + n)]) for a, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert ends.max() <= 256 and (placed.offset == ends - placed.length).all()


@pytest.mark.parametrize("text", [
    " " * 1_200_000, "a" + " " * 1_000_000 + "b", "a\n" + "\t" * 60_000 + " b <|endoftext|>" + " " * 50_000, "x<|endoftext|> y", "\u3000" * 60_000 + "!", ""])
def test_ids_of_long_white_space_and_special_tokens_equal_the_library(text):
    from tokenizers import Tokenizer

    assert encode(encoder(TOKENIZER), text).tolist() == Tokenizer.from_file(SAME_TOKENIZER).encode(text, add_special_tokens=False).ids


def test_pieces_of_long_runs_of_spaces_equal_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [a + " " * n + b for n in (*range(1, 70), 200_000) for a, b in (("", ""), ("x", "y"))]
    assert [ids.tolist() for ids in Pieces(PIECES).encode(texts)] == library.encode(texts)


@pytest.mark.parametrize("seed", range(6))
def test_packing_plans_come_near_the_fewest_possible(seed):
    r = random.Random(seed)
    counts = {r.randint(1, 500): r.randint(1, 4000) for _ in range(r.randint(1, 200))}
    plan = plan_packing(counts, 500)
    assert plan.groupby("length").n.sum().to_dict() == counts
    used = int((plan.sequence + -(-plan.n // plan.per)).max())
    large = sum(n for length, n in counts.items() if length > 250)
    assert used <= 1.02 * max(large, sum(a * b for a, b in counts.items()) / 500) + 0.2 * large + 2


def test_near_duplicates_equal_all_pairs(documents, texts):
    def shingles(text):
        words = (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))).split()
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in texts):
            break
    found = {r.doc_id: r for r in near_duplicate_groups(documents, 4, 80).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), c, c == i) for i, c in component.items()}


def assert_passages_equal_a_count_of_all_strings(documents, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    for r in cut_repeats(documents).collect():
        text, gone = raw[r.doc_id], set()
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(gone), spans)
        assert hashlib.sha256(r.kept).digest() == hashlib.sha256(kept).digest()


def test_passages_equal_a_count_of_all_strings(documents, texts):
    assert_passages_equal_a_count_of_all_strings(documents, texts)


def test_a_frequent_phrase_does_not_fill_one_suffix_array(spark, monkeypatch):
    r = random.Random(9)
    letters = lambda n: "".join(r.choice("abcdefghijklmnop") for _ in range(n))
    phrase, left, right = letters(230), letters(90), letters(90)
    cuts = [phrase[60:120], phrase[20:180], phrase[10:209], phrase, left + phrase[60:120], phrase[60:120] + right, left + phrase[60:120] + right]
    texts = {i: letters(250) + cuts[i % len(cuts)] + letters(250) for i in range(210)}
    sizes, search = [], repeated_passages._sorted_repeats

    def measured(texts, shards, length, *key):
        sizes.extend(x.n for x in texts.groupBy(*(key or ["anchor"])).agg(F.sum(F.length("text")).alias("n")).collect())
        return search(texts, shards, length, *key)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "_sorted_repeats", measured)
    assert_passages_equal_a_count_of_all_strings(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)
    assert 0 < max(sizes) <= 4000


def test_lines_keep_their_first_occurrence(spark):
    long = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [(1, f"{long}\nfirst\n\n"), (2, f"{long.upper()}!!\nsecond\n\n"), (3, f"{long.replace('lazy', 'sleepy')}\nthird"), (4, "page 12\nown"), (5, "Page 73\nPAGE: 12")]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (3, 0, rows[0][1]), 2: (3, 1, "second\n\n"), 3: (2, 1, "third"), 4: (2, 0, "page 12\nown"), 5: (2, 1, "Page 73\n")}


def test_near_lines_are_found_wherever_their_edits_are(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(6))
    rows, copies = [], 0
    for n in (9, 10, 19, 20, 35, 50, 120):
        for _ in range(30):
            line = [word() for _ in range(n)]
            near = list(line)
            for at in r.sample(range(n), n // 10):
                near[at] = word()
            longer = [*line[: n // 2], word(), *line[n // 2 :]]
            far = list(line)
            for at in r.sample(range(n), n // 10 + 1):
                far[at] = word()
            other = {"near": near, "longer": longer, "far": far}
            kind = r.choice(list(other))
            copies += kind != "far"
            rows += [(len(rows), " ".join(line), False), (len(rows) + 1, " ".join(other[kind]), kind != "far")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, near boolean")).collect()
    assert copies > 100 and {x.doc_id: x.n_removed == 1 for x in found} == {i: near for i, _, near in rows}


def test_sentence_pieces_equal_the_library_and_come_back(documents, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = encode_texts(documents, PIECES).cache()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.text for r in decode_ids(encoded, PIECES).collect()} == {i: t or "" for i, t in texts.items()}


def tokens(text: str | None) -> list[bytes]:
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    return [*(text or "").encode().translate(lower).split(), b"\n"]


def test_base_scores_are_exact_and_the_model_beats_them(documents, texts):
    held_out = [i for i in texts if i % 5 == 0]
    counts = Counter(w for i, t in texts.items() if i % 5 for w in tokens(t))
    total = sum(counts.values())
    rows = {r.doc_id: r for r in score_documents(documents, F.col("doc_id") % 5 != 0).collect()}
    for i, text in texts.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(text))
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens(text)), sum(w in counts for w in tokens(text)))
    assert sum(rows[i].score for i in held_out) > sum(rows[i].base_score for i in held_out)


def test_pairs_and_triples_seen_once_count_in_a_large_corpus(spark, texts):
    rows = [(i, t, i % 5 != 0) for i, t in texts.items()] + [(1000 + i, "again and " * 100_000, True) for i in range(6)]
    trained = [tokens(t) for _, t, own in rows if own]
    n = Counter(tuple(t[i : i + k]) for t in trained for k in (1, 2, 3) for i in range(len(t) - k + 1))
    followers, by_count = Counter(g[:-1] for g in n), Counter(c for g, c in n.items() if len(g) == 1)
    total, words = sum(map(len, trained)), by_count.total()
    off = (by_count[1] + 1) / (by_count[1] + 2 * by_count[2] + 2)

    def chance(gram):
        if len(gram) == 1:
            return (n[gram] - off) / total if n[gram] else off * words / total
        context, lower = n[gram[:-1]], chance(gram[1:])
        return (max(n[gram] - 0.75, 0) + 0.75 * followers[gram[:-1]] * lower) / context if context else lower

    documents = spark.createDataFrame(rows, "doc_id long, text string, own boolean").repartition(4)
    found = {r.doc_id: r.score for r in score_documents(documents, F.col("own")).collect()}
    for i, text in texts.items():
        t = tokens(text)
        assert found[i] == pytest.approx(sum(math.log10(chance(tuple(t[max(k - 2, 0) : k + 1]))) for k in range(len(t))))


def test_shards_are_balanced_and_gapless(documents, texts):
    rows = byte_shards(documents.filter("doc_id <> 55 and length(text) < 5000 or text is null"), 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows.rename(columns={"size": "bytes"}).assign(size=rows["size"]).itertuples())


def test_languages_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = documents.filter("doc_id % 3 = 1").select("doc_id", "lang")
    rows = detect_languages(documents, F.col("doc_id") % 3 != 1).join(held_out, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
