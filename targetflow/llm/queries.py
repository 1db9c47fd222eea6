"""Jobs over whole tables: each takes a session and the folder that holds one Parquet dataset per table.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetflow.llm import (chat, collocations, language, nearest, ngram_join, packing, passages, personal_data,
                            quality_rules, tiered_packing, token_files, word_bpe)
from targetflow.session import fresh_folder
from targetflow.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, judged by rules learned from the labels."""
    docs = _table(spark, folder, "documents")
    model = quality_rules.train_quality(docs, _table(spark, folder, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), model).select(
        "doc_id", *[f"verdict.{c}" for c in quality_rules.COUNTS], "verdict.base_failed", "verdict.kept", "verdict.quality")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    found = ngram_join.near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages found elsewhere too, and a digest of what is left."""
    cut = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter, chosen by id, is held out of the training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(F.coalesce(~held_out, F.lit(True))))
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files back and return what each document holds."""
    files = fresh_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] < len(personal_data.KINDS))

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")
    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.describe_spans(fixed), 256).alias("base_sha256"),
                        personal_data.describe_spans(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    pieces = packing.cut_into_pieces(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces)


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text they decode to."""
    encoded = word_bpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer log continues, rendered for training."""
    return chat.render(chat.collapse_snapshots(_table(spark, folder, "conversations")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by integer inner product."""
    return nearest.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def firm_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most firmly."""
    return collocations.top_phrases(_table(spark, folder, "documents"))


def tier_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens, by context tier."""
    return tiered_packing.pack_by_tier(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
