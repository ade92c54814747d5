"""From raw documents to training sequences: five steps, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.language import detect_languages
from hourglass.llm.line_dedup import drop_repeated_lines
from hourglass.llm.near_duplicates import near_duplicate_groups
from hourglass.llm.packing import pack_documents
from hourglass.llm.queries import table, tokenizer_file
from hourglass.llm.repeated_passages import cut_repeats
from hourglass.session import fresh_folder


def _with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents with new texts and their lengths; those that lost all of their text go."""
    changed = docs.drop("text", "n_chars").join(texts, "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in any known language."""
    found = detect_languages(docs, F.lit(True)).filter("lang_pred <> 'und'")
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of equal or nearly equal lines."""
    cut = drop_repeated_lines(docs).filter("n_removed = 0 or text rlike '\\\\S'")
    return _with_texts(docs, cut.select("doc_id", "text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    kept = near_duplicate_groups(docs, words=5, percent=80).filter("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur again; a character that a cut splits goes as a whole."""
    decode = F.pandas_udf(lambda kept: kept.map(lambda b: b.decode("utf-8", "ignore")), "string")
    cut = cut_repeats(docs, length=200).select("doc_id", "n_removed", decode("kept").alias("text"))
    return _with_texts(docs, cut.filter("n_removed = 0 or text rlike '\\\\S'").select("doc_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every token in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 2048)


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
