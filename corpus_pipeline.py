"""A training corpus from raw documents: clean, free of repeats and benchmark passages, and encoded.

Each stage takes the documents that the one before kept, as rows of `doc_id`, `text`, `lang`, `source` and `n_chars`,
and returns such rows; the last one adds the piece ids. `run` writes every stage's rows to the session's shared folder
and reads them again, so a stage that fails is all that has to be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import contamination, pieces, repeats, similarity, toxicity
from salesmart.llm.queries import TOXIC_SCORE, table, tokenizer_path
from salesmart.llm.shards import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't find toxic."""
    scored = toxicity.score(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))
    return scored.where(F.col("score") < TOXIC_SCORE).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id."""
    return similarity.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those of which nothing is left go."""
    cut = repeats.remove_repeats(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    marked = contamination.benchmark_hits(docs, table(spark, sf_dir, "benchmark"))
    return marked.where(~contamination.contaminated()).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids."""
    return pieces.encode(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's rows."""
    folder, docs = new_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
