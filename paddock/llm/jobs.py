"""Runnable jobs over the stored corpus tables: one function of (spark, root) each.

``root`` holds ``documents.parquet``, ``embeddings.parquet``, ``labels.parquet``,
``benchmark.parquet`` and ``conversations.parquet``. Every job reads its whole table and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import byte_pairs, languages, nearest, packing, passages, pieces, quality_rules, ranked_search
from paddock.llm import near_duplicates as near
from paddock.llm import secrets, toxicity


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by 85 percent equal three-word shingles, with the one to keep of each."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near.near_duplicates(docs, shingle_words=3, min_percent=85)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once 13-word passages of earlier documents are cut out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return passages.without_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    return quality_rules.quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train_language_model(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as counts, a digest and a list of spans."""
    found = secrets.find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def of_kinds(kinds):
        return F.filter("secrets", lambda span: span["kind"].isin(kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_kinds(base)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 2048; ``tokenizers`` is the folder of
    tokenizer files (by default the one that TOKENIZER_DIR names)."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(docs, f"{folder}/word_bpe_49k.json", capacity=2048)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; the labels of a fifth of them are held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), neighbours=20)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, as a count and a checksum, with a digest of the text
    decoded from them; ``tokenizers`` as for ``packed_documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return pieces.decode_documents(pieces.encode_documents(docs, model), model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"),
        F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"),
    )


def byte_pair_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, as a count and a digest, with a digest of the text
    decoded from them; ``tokenizers`` as for ``packed_documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    file = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return byte_pairs.decode_documents(byte_pairs.encode_documents(docs, file), file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for each item of ``benchmark.parquet``, by the terms they share."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return ranked_search.ranked_search(docs, spark.read.parquet(f"{root}/benchmark.parquet"), results=50)
