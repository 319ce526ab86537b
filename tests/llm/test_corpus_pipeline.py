"""Stages of the corpus pipeline."""

import pyarrow as pa

import corpus_pipeline
from cartwheel.llm.queries import BATCH_BYTES, table


def test_texts_meet_only_the_ids_to_drop(spark, tmp_path):
    texts = ["one two three four five six", "one two three four five six", "seven eight nine ten eleven twelve", None]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    long = spark.range(0, 100, 1, 1).selectExpr("id AS doc_id", "repeat('x', 200000) AS text")
    long.write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    found = table(spark, str(tmp_path), "documents").mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in found) == 100 and max(r.bytes for r in found) < BATCH_BYTES + 300_000
