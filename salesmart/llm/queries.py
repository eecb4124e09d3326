"""The corpus jobs over a folder of tables: each function takes (spark, folder) and returns its result per row.

A folder holds `documents` (doc_id, text, ...), `pages` (page_id, url, html), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text) as Parquet. The tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    contamination, credentials, licenses, phrases, pieces, quality, repeats, shards, similarity, token_counts, token_files, toxicity, warc,
)

CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and whether it is too much."""
    found = contamination.benchmark_hits(_texts(spark, folder), table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("hit_items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), contamination.contaminated().alias("contaminated"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read every document back from them."""
    target = shards.new_folder(spark, "token-files")
    token_files.write_token_files(_texts(spark, folder), tokenizer_path("byte_bpe_50k.json"), target)
    return token_files.read_token_files(spark, target)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    documents = _texts(spark, folder).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.count_tokens(documents, tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    cut = repeats.remove_repeats(_texts(spark, folder))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones are held out from training, so they measure it."""
    documents = _texts(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scorer = toxicity.train(documents, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether rules and isolation forest keep it."""
    documents = _texts(spark, folder)
    forest, threshold = quality.fit(documents, table(spark, folder, "labels"))
    judged = quality.judge(quality.rule_statistics(documents), forest, threshold)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails_rules().alias("base_failed"), "kept", "anomaly")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    target = shards.new_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), target)
    return warc.read_archives(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the text again."""
    encoded = pieces.encode_checked(_texts(spark, folder), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similarity.similar_groups(_texts(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license that each document states best, if any, and all that it states."""
    found = licenses.find_licenses(_texts(spark, folder))
    best = F.try_element_at("licenses", F.lit(1))
    return found.select("doc_id", best["name"].alias("license"), best["coverage"].alias("coverage"),
                        best["first"].alias("first_word"), F.transform("licenses", lambda x: x["name"]).alias("all_licenses"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document: how many of the usual kinds, and the places of all."""
    found = credentials.find_secrets(_texts(spark, folder))
    usual = ("assign", "access", "hex")
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in usual]
    places = [F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
              for x in (F.filter("secrets", lambda x: x["kind"].isin(*usual)), F.col("secrets"))]
    return found.select("doc_id", *counts, F.sha2(places[0], 256).alias("base_sha256"), places[1].alias("spans"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed phrases of each language in the corpus."""
    return phrases.find_phrases(table(spark, folder, "documents"))
