"""A training corpus from raw documents, in stages that each read what the last one kept.

``run(spark, tables_dir)`` applies the stages to the stored table
``documents``.  Every stage's result is written to the shared folder named by
``spark.checkpoint.dir`` and read again, so a stage that fails can start over
from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import mixing, near_duplicates, pieces, secret_scan, toxicity
from changeflow.llm.tables import free_name, read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic by a model learnt from ``labels``; those without text stay."""
    model = toxicity.fit_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    score = free_name(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, model, score_col=score)
    return scored.where((F.col(score) < toxicity.THRESHOLD) | (F.coalesce(F.length("text"), F.lit(0)) == 0)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group with a similarity of 0.8 or more over five-word shingles: that with the smallest id.

    Documents are told apart by id and text, so different ones that share an
    id, or have none, are all kept; a document with an id goes before one
    without.  Rows that repeat the kept one are dropped as well.  Documents
    without words are no duplicates and all stay.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates.near_duplicates(docs.select(name.alias("name"), "text"), "name", width=5, percent=80)
    kept = groups.where("kept and n_shingles > 0").select(F.col("name.doc_id").alias("_id"), F.col("name.text_hash").alias("_hash")).distinct()
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(mixing.WORD)
    worded = docs.where(~blank).withColumn("_text_hash", F.xxhash64("text"))
    same = (F.col("_text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    one = worded.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
    return one.unionByName(docs.where(blank))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the values of secrets replaced by a mark; ``n_chars`` follows the text."""
    clean = secret_scan.redacted(docs)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with sources weighted 1, 2 and 3 in turn."""
    return mixing.mixed(docs, mixing.cycling_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents as SentencePiece ids, by the model that TOKENIZER_DIR holds."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
