"""The corpus jobs over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import bpe, fill_in_middle, hard_negatives, host_quality, mixing, near_duplicates, pieces, quality_classifier, secret_scan, token_files, top_k, toxicity, warc
from .tables import read_table


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their near-duplicate component: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document, with its own verdict and that of its source."""
    judged = host_quality.judge(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for measuring accuracy."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_classifier.fit_quality(docs, labels.where(_fold(4) != 2))
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring accuracy."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; no secret itself is returned."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS if kind != "guess"]
    known = joined(F.filter("spans", lambda s: s["kind"] != "guess"))
    return found.select("doc_id", *counts, F.sha2(known.cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("guess"))


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report what the files hold.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir``, or in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.token_file_index(spark, path)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report what is read back from them."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources share the mix by weights 1, 2 and 3."""
    docs = read_table(spark, tables_dir, "documents")
    rows = mixing.taken(mixing.document_copies(docs, mixing.cycling_weights(docs)))
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def _whole_vectors(table: DataFrame) -> DataFrame:
    """The table with ``vector``: components in whole 256ths.  Vectors with a null or non-finite component are left out."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(finite).withColumn("vector", whole)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, over components in 256ths."""
    vectors = _whole_vectors(read_table(spark, tables_dir, "embeddings")).select("vec_id", "vector")
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these decode to.

    The model is ``piece_bpe_32k.model`` in ``tokenizer_dir``, or in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), model)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector.

    Every seventh vector gets the next label first, so that some labels disagree with their vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _whole_vectors(read_table(spark, tables_dir, "embeddings")).select("vec_id", "vector", label.alias("label"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def word_pair_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded by byte pair encoding, as digests.

    The model is ``word_bpe_49k.json`` in ``tokenizer_dir``, or in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = bpe.encode_documents(read_table(spark, tables_dir, "documents"), model)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    rows = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2(text.cast("binary"), 256).alias(f"{name}_sha256") for name, text in (("output", F.col("output")), ("restored", back))]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
