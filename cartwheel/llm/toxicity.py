"""Toxicity by a chain of linear classifiers over telling words and word beginnings.

Categories are learnt in a fixed order.  Each model sees the document's telling words and,
as further inputs, the probabilities that earlier models gave.  Those inputs are made out of
fold while training: a document's earlier probabilities come from models that never saw it,
so later models learn to trust them as far as they deserve.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cartwheel.llm.text import portions
from cartwheel.llm.work import free_name, stored

BEGINNINGS = (4, 5)
LEAST_ROWS = 30  # labelled documents without which nothing can be learnt
TO_BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def traits(text: bytes) -> set[bytes]:
    """The distinct words of a text, and word beginnings marked with a star."""
    words = set(text.lower().translate(TO_BLANK).split())
    found = set(words)
    for n in BEGINNINGS:
        found.update(w[:n] + b"*" for w in words if len(w) > n)
    return found


def with_traits(docs: DataFrame, name: str, vocabulary: list[str] | None) -> DataFrame:
    """Add an array column of each text's traits, only those of the vocabulary if there is one."""
    at = docs.columns.index("text")
    wanted = None if vocabulary is None else {v.encode() for v in vocabulary}

    def work(batches):
        for batch in portions(batches):
            rows = []
            for text in batch.column(at):
                found = traits(text.as_buffer().to_pybytes()) if text.is_valid else set()
                found = found if wanted is None else found & wanted
                rows.append(sorted(t.decode(errors="ignore") for t in found))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.string()))], names=[*batch.schema.names, name])

    schema = StructType([*docs.schema.fields, StructField(name, ArrayType(StringType()))])
    return docs.mapInArrow(work, schema)


@dataclass
class Chain:
    """Fitted models in the order of their categories."""

    categories: list[str]
    vocabulary: list[str]
    models: list[LogisticRegressionModel]

    def vectors(self, df: DataFrame, traits_column: str, output: str) -> DataFrame:
        model = CountVectorizerModel.from_vocabulary(self.vocabulary, traits_column, output)
        return model.setBinary(True).transform(df)


def telling(sample: DataFrame, categories: list[str], most: int, least_score: float) -> list[str]:
    """Traits whose share among a category's documents differs clearly from the rest's."""
    n, *positive = sample.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    counts = sample.select(F.explode("traits").alias("trait"), *categories).groupBy("trait")
    counts = counts.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 5")
    scores = []
    for category, hits in zip(categories, positive):
        share = (hits or 0) / max(n, 1)
        spread = F.sqrt(F.col("n") * F.lit(share * (1 - share)) + 1)
        scores.append(F.abs(F.col(category) - F.col("n") * share) / spread)
    best = counts.select("trait", F.greatest(*scores, F.lit(0.0)).alias("score")).where(F.col("score") >= least_score)
    return sorted(r.trait for r in best.orderBy(F.desc("score"), "trait").limit(most).collect())


def probability(model: LogisticRegressionModel, df: DataFrame, name: str) -> DataFrame:
    """Add a model's probability of its category and drop the columns that it leaves."""
    made = ["raw_prediction_", "probability_", "prediction_"]
    model = model.copy().setRawPredictionCol(made[0]).setProbabilityCol(made[1]).setPredictionCol(made[2])
    return model.transform(df).withColumn(name, vector_to_array(made[1])[1]).drop(*made)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, str],
    training_rows: int = 20_000,
    folds: int = 3,
    most_traits: int = 2_000,
    least_score: float = 6.0,
) -> Chain | None:
    """Learn the categories from labelled documents, in order.

    `categories` maps each name to an SQL expression over `labels` that is true for its
    documents.  Labels that are null anywhere are left out.  The models are fitted on at most
    `training_rows` labelled documents, those with the smallest hashes of their ids.  None if
    fewer than LEAST_ROWS documents are labelled.
    """
    names = list(categories)
    marks = labels.select("doc_id", *[F.expr(e).cast("int").alias(c) for c, e in categories.items()]).dropna()
    marks = marks.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in names])
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")  # at most training_rows rows
    sample = stored(with_traits(sample, "traits", None).drop("text"), "labelled")
    if sample.count() < LEAST_ROWS:
        return None
    chain = Chain(names, telling(sample, names, most_traits, least_score) or ["*"], [])
    data = chain.vectors(sample, "traits", "words").drop("traits")
    data = stored(data.withColumn("fold", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(folds))), "vectors")
    for i, category in enumerate(names):
        inputs = f"inputs_{i}"
        data = VectorAssembler(inputCols=["words", *[f"given_{j}" for j in range(i)]], outputCol=inputs).transform(data)
        learner = LogisticRegression(featuresCol=inputs, labelCol=category, regParam=1e-3, maxIter=40, standardization=False)
        chain.models.append(learner.fit(data))
        if i + 1 < len(names):
            parts = [probability(learner.fit(data.where(F.col("fold") != k)), data.where(F.col("fold") == k), f"given_{i}") for k in range(folds)]
            joined = parts[0]
            for part in parts[1:]:
                joined = joined.unionByName(part)
            data = stored(joined, "given")
    return chain


def score_chain(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add a column for each category, named after it, with its probability.

    Null and empty texts have no traits and get what the models say of such texts.  Names already
    taken get an underscore.
    """
    hits = free_name(docs, "traits")
    kept, names = docs.columns, []
    df = chain.vectors(with_traits(docs, hits, chain.vocabulary), hits, free_name(docs, "word_vector"))
    words = df.columns[-1]
    for i, (category, model) in enumerate(zip(chain.categories, chain.models)):
        inputs = free_name(df, f"inputs_{i}")
        df = VectorAssembler(inputCols=[words, *names], outputCol=inputs).transform(df)
        names.append(free_name(df, category))
        df = probability(model.copy().setFeaturesCol(inputs), df, names[-1])
    return df.select(*kept, *names)


def flag_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add low_quality and toxic_score, the probabilities of a chain learnt from the labels, and toxic.

    A document is toxic from a score of `threshold` on.  With too few labelled documents, both
    probabilities are null and nothing is toxic.  Names already taken get an underscore.
    """
    chain = train_chain(docs, labels, {"low_quality": "quality = 0", "toxic_score": "toxic = 1"})
    toxic = free_name(docs, "toxic")
    if chain is None:
        unknown = F.lit(None).cast("double")
        return docs.withColumns({free_name(docs, "low_quality"): unknown, free_name(docs, "toxic_score"): unknown, toxic: F.lit(False)})
    scored = score_chain(docs, chain)
    return scored.withColumn(toxic, F.col(scored.columns[-1]) >= threshold)
