"""The jobs over the folder of tables: each takes a session and the folder and
returns its result, with the settings meant for whole corpora."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import curve_shards, decontamination, exact_duplicates, language_model, near_duplicates, packing, page_text, quality, repetition, secrets, token_files, whitening
from cardpulse.session import run_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of benchmark items in all documents, and the documents that consist of them to a twentieth or more."""
    found = decontamination.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as directly addressable token ids, read them back, and digest each document's ids."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles, and keep one of each group."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find passwords, access keys, long hexadecimal strings and other secrets in all documents."""
    found = secrets.secrets(_read(spark, folder, "documents"))
    base = [r.kind for r in (secrets.ASSIGNED, secrets.ACCESS_KEY, secrets.HEXADECIMAL)]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, base), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's likelihood under models learnt from six sevenths of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return language_model.document_scores(_read(spark, folder, "documents"), held_out, _tokenizer("piece_bpe_32k.model"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every web page."""
    return (page_text.page_texts(_read(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))


def hand_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by hand: those of low quality or with abuse are to go."""
    return _read(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("reject"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by a filter learnt from weak labellers and the hand-made labels."""
    docs = _read(spark, folder, "documents")
    bad = quality.fit(docs, hand_labels(spark, folder)).likelihood("text")
    return docs.select("doc_id", bad.alias("bad_likelihood")).withColumn("kept", F.col("bad_likelihood") <= 0.5)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents whose text is the same but for white space, and the one of each group that stays."""
    return exact_duplicates.exact_duplicates(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens that each hold the corpus's mixture of sources."""
    pieces = packing.pack(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts along a curve through language, source and length."""
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = _read(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(body) + 16).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"))
    return (curve_shards.curve_shards(rows, ["lang", "source", "size"], 40, "doc_id")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project all embeddings on the four leading components of their distinct vectors, each scaled to variance one."""
    return whitening.whiten(_read(spark, folder, "embeddings"))


def repetitive_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by how much of it lies in repeated lines and runs of words."""
    return (repetition.repetition(_read(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
