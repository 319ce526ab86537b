"""Turn raw documents into packed training sequences, one operator after the other.

Each stage takes the documents that the one before kept, and its result is written as
Parquet and read again, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import boilerplate, decontamination, near_duplicates, packing, toxicity
from cartwheel.llm.queries import table, tokenizer_path
from cartwheel.llm.work import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic."""
    scored = toxicity.flag_toxic(docs, table(spark, sf_dir, "labels"))
    return scored.where(~F.col(scored.columns[-1])).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without cross-site boilerplate; those that were nothing else go."""
    cut = boilerplate.remove_shared_lines(docs)
    blank = F.btrim("text", F.lit(boilerplate.BLANKS)) == ""
    kept = cut.where((F.col(cut.columns[-1]) == 0) | ~blank)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    The ids to drop are stored first: Spark then knows how few they are and sends them to the
    documents, where it would else sort all texts by id.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    repeated = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "repeated")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    found = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark"))
    n_words, spans, _ = found.columns[-3:]
    return found.where(~decontamination.is_contaminated(decontamination.hit_words(spans), F.col(n_words))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, laid out in training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
