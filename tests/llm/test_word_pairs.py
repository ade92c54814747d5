"""Byte-pair ids against those of the tokenizers library, on texts made up to be awkward."""

import os
import random

import pytest

from hourglass.llm.word_pairs import WordPairs, decode_words, encode_words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def awkward_texts() -> list[str | None]:
    r = random.Random(2)
    word = lambda letters, n: "".join(r.choice(letters) for _ in range(n))
    return [
        None, "", " \n\t", "Don't I'LL we'Ve 's", "ΑΣ Σσς İstanbul É é ́x", "a　b\x85c\x1cd\te", "🙂🙂 👨‍👩‍👧!!",
        "end<|endoftext|>start <|startoftext|>", "<|endoftext|>", "x" * 50_000, "ab" * 5_000, " " * 100_000 + "x",
        "".join(map(chr, range(1, 0x3000))), " ".join(map(chr, range(1, 0x3000))),
        *("a" * n for n in range(1, 30)), *("!" * n for n in range(1, 30)), *(word("ha", n) for n in range(1, 100)),
        *(" ".join(word("aeionrst", r.randint(1, 30)) for _ in range(200)) for _ in range(20)),
    ]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = dict(enumerate(awkward_texts()))
    documents = spark.createDataFrame([(i, t, "clash", [1]) for i, t in texts.items()], "doc_id long, text string, tokens string, ids array<int>")
    rows = decode_words(encode_words(documents.repartition(3), FILE), FILE).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_no_rows_null_ids_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "one two"), (1, "one two")], "doc_id long, text string")
    assert encode_words(documents.limit(0), FILE).collect() == []
    first, second = encode_words(documents, FILE).collect()
    assert first == second and len(first.ids) == 2
    assert decode_words(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), FILE).first().text is None


def test_full_caches_change_no_ids(monkeypatch):
    monkeypatch.setattr("hourglass.llm.word_pairs.CACHED_CHUNKS", 3)
    pairs = WordPairs(FILE)
    text = "the quick brown fox <|endoftext|> jumps"
    assert len({pairs.encode([text, f"{i}"])[0].tobytes() for i in range(4)}) == 1
