"""Each operator over a folder's ``documents`` or ``embeddings`` table, with production parameters."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.binary_codes import nearest_by_codes
from hourglass.llm.inner_product_search import top_inner_products
from hourglass.llm.language import detect_languages
from hourglass.llm.language_model import score_documents
from hourglass.llm.line_dedup import drop_repeated_lines
from hourglass.llm.near_duplicates import near_duplicate_groups
from hourglass.llm.packing import pack_documents
from hourglass.llm.repeated_passages import cut_repeats
from hourglass.llm.sentence_pieces import decode_ids, encode_texts
from hourglass.llm.sharding import byte_shards
from hourglass.llm.word_pairs import decode_words, encode_words
from hourglass.llm.word_runs import collapse_runs


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that TOKENIZER_DIR names, the same on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. A session without a checkpoint folder, as in tests, gets one of its own."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), 2048)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), words=4, percent=80)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learnt from two thirds of the labelled ones; ``held_out`` marks the rest."""
    documents = table(spark, folder, "documents")
    found = detect_languages(documents, _fold(3) != 1)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line of the corpus, exactly or nearly."""
    return drop_repeated_lines(table(spark, folder, "documents"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest whole-number inner products."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256)


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every text."""
    return encode_texts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def sentence_piece_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text decoded from its SentencePiece ids."""
    return decode_ids(sentence_piece_ids(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every text under a model of nine tenths of them; ``held_out`` marks the rest."""
    scored = score_documents(table(spark, folder, "documents"), _fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes. Shards are not stable under growth, so ``grown_shard`` is null."""
    cut = byte_shards(table(spark, folder, "documents"), 16)
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without passages of 200 bytes or more that occur again, as counts and a digest."""
    cut = cut_repeats(table(spark, folder, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the twenty others with the largest inner products."""
    vectors = table(spark, folder, "embeddings")
    return nearest_by_codes(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def word_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every text and the text decoded from them, as a count and digests."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    texts = decode_words(encode_words(table(spark, folder, "documents"), tokenizer), tokenizer)
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of stretches of words that repeat at once, the longest one, and digests of all of them and of the text without repeats."""
    runs = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = collapse_runs(documents).withColumn("longest", F.array_max(runs))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
