"""Runnable jobs of the corpus operators: each takes a Spark session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import boilerplate, decontamination, language_model, packing, quality, repeated_passages, sanitising, toxicity, warc
from cartwheel.llm.near_duplicates import near_duplicate_groups
from cartwheel.llm.nearest import nearest
from cartwheel.llm.vectors import whole_vectors
from cartwheel.llm.whitening import whiten


BATCH_BYTES = 4 << 20


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the folder.

    Spark hands rows to Python 10,000 at a time, however long their texts are, and holds each such
    batch on both sides.  From here on the session also ends a batch at BATCH_BYTES.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, source_dir, "benchmark"))
    found = found.withColumn("n_hit", decontamination.hit_words(F.col("spans")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(table(spark, source_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document; the smallest id of each group is kept."""
    groups = near_duplicate_groups(table(spark, source_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probabilities of low quality and toxicity, and whether it is toxic."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = toxicity.flag_toxic(docs, table(spark, source_dir, "labels"))
    return found.select("doc_id", "low_quality", "toxic_score", "toxic", (~F.col("toxic")).alias("kept"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents after cross-site boilerplate lines have been cut."""
    cut = boilerplate.remove_shared_lines(table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return cut.select("doc_id", "source", "removed_lines", "text")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What web archives say of each page after writing all pages and reading them back."""
    path = warc.archive_folder(spark)
    warc.write_archives(table(spark, source_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document, the fixed rules' verdict and the outlier test's."""
    judged = quality.judge_quality(table(spark, source_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, where the spans lie, and the text without them."""
    found = sanitising.find_personal_data(table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[count(kind) for kind in sanitising.PATTERNS],
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
        sanitising.sanitised(F.col("text"), F.col("spans")).alias("sanitised"),
    )


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each text's log-probability under a model of six sevenths of the documents."""
    number = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return language_model.score_texts(table(spark, source_dir, "documents"), F.crc32(number) % 7 == 2)


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each text once passages of earlier documents are cut."""
    cut = repeated_passages.remove_repeated_passages(table(spark, source_dir, "documents"))
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest others, by inner product, of every fiftieth embedding."""
    return nearest(whole_vectors(table(spark, source_dir, "embeddings")), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    found = whiten(whole_vectors(table(spark, source_dir, "embeddings")))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
