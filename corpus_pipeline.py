"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, root) on the documents that the stage before it kept;
its result is written before the next one reads it. All stages but the last return the columns
of ``documents``. Every stage works on any rows: NULL or empty texts, repeated rows and further
columns pass through as its operator's docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.languages import identify_languages, train_language_model
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.packing import pack_documents
from paddock.llm.passages import without_repeated_passages
from paddock.llm.secrets import redact_secrets
from paddock.llm.storing import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with text in a recognisable language; ``lang`` is filled in where it is NULL.

    Only documents without any letter are rejected, and those on which no language stands out (a
    probability less than a fifth above an even share). Rows without a doc_id stay as they are.
    """
    model = train_language_model(docs)
    least = 1.2 / len(model.languages) if len(model.languages) > 1 else 0.0
    found = identify_languages(docs, model).where((F.col("lang_pred") != "und") & (F.col("score") >= least))
    found = found.groupBy("doc_id").agg(F.min("lang_pred").alias("lang_pred"))
    lang = F.coalesce(docs["lang"], found["lang_pred"]).alias("lang")
    return (
        docs.join(found, docs["doc_id"] == found["doc_id"], "left")
        .where(docs["doc_id"].isNull() | found["doc_id"].isNotNull())
        .select(_replaced(docs, lang=lang))
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates, once.

    Rows with one doc_id are one document. Rows without a doc_id are compared with nothing and stay.
    """
    kept = near_duplicates(docs, shingle_words=5, min_percent=80).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one holds; a document of which
    nothing is left goes. Texts that lose nothing keep their white space."""
    cut = without_repeated_passages(docs, window=50).where("n_removed > 0")
    cut = cut.groupBy("doc_id").agg(F.min("kept_text").alias("kept_text"))
    text = F.coalesce(cut["kept_text"], docs["text"])
    return (
        docs.join(cut, docs["doc_id"] == cut["doc_id"], "left")
        .where(cut["kept_text"].isNull() | (cut["kept_text"] != ""))
        .select(_replaced(docs, text=text.alias("text"), n_chars=F.length(text).cast("long").alias("n_chars")))
    )


def _replaced(docs: DataFrame, **columns: Column) -> list[Column]:
    """The columns of ``docs``, some of them replaced."""
    return [columns.get(name, docs[name]) for name in docs.columns]


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each password, key and token."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", capacity=2048)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
