"""Document quality scoring with pooled random-indexing word vectors and a small calibrated MLP."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from tabclass.llm import corpus
from tabclass.llm.network import MLPClassifier
from tabclass.llm.word_vectors import WordVectors, train_word_vectors
from tabclass.operators import joins

_LABEL_BYTES = 32


@dataclass(frozen=True)
class QualityClassifier:
    """Text-only classifier that accepts documents with a score of at least ``min_score``."""

    vectors: WordVectors
    network: MLPClassifier
    min_score: float = 0.3

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> QualityClassifier:
        """Train word vectors on all ``docs`` and the network on ``labels`` (``doc_id, quality``).

        At most ``max_examples`` examples are sampled by id hash. Labels other than 0 and 1, labels with no
        matching document, and ids with conflicting labels are ignored; duplicates count once. Unless both
        classes are present, all texts get the same score, which is 0.5 if the training set is empty.
        """
        vectors = train_word_vectors(docs)
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(vectors.matrix)

        @arrow_udf("array<double>")
        def embed_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(WordVectors(broadcast_matrix.value).pool(texts)),
                pa.list_(pa.float64()),
            )

        sampled_labels = (
            labels.selectExpr(corpus.DOC_ID, "try_cast(quality AS DOUBLE) AS label")
            .filter("doc_id IS NOT NULL AND label IN (0, 1)")
            .groupBy("doc_id")
            .agg(expr("avg(label) AS label"))
            .filter("label IN (0, 1)")
            .join(docs.selectExpr(corpus.DOC_ID).distinct(), "doc_id", "semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        examples = (
            joins.lookup_join(
                corpus.select_texts(docs),
                sampled_labels,
                ["doc_id"],
                "inner",
                max_examples * _LABEL_BYTES,
            )
            .select(
                xxhash64("doc_id").alias("lot"),
                "label",
                embed_texts("text").alias("features"),
            )
            .distinct()
            .orderBy("lot", "features")
            .limit(max_examples)
            .toArrow()
        )
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vectors.n_features)
        )
        return cls(
            vectors,
            MLPClassifier.fit(
                features, np.asarray(examples["label"]), vectors.emphasis
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, predicted`` for every row. Null text is scored as an empty string."""
        scored = docs.select(
            expr(corpus.DOC_ID), self._probability(docs.sparkSession).alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.min_score).cast("int")
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows for which ``score`` predicts 1, including duplicates."""
        return docs.filter(self._probability(docs.sparkSession) >= self.min_score)

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_matrix = spark.sparkContext.broadcast(self.vectors.matrix)
        network = self.network

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(WordVectors(broadcast_matrix.value).pool(texts))
            )

        return quality_score(expr(corpus.TEXT))
