"""Quality classifier: a calibrated two-layer network over pooled random-indexing word vectors.

The word vectors are learned from all documents. The network is small and is trained in memory on
the pooled vectors of a bounded sample of labelled documents. Scoring is a column projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from foldspar.llm import arrays
from foldspar.llm.corpus import apply_text_udf
from foldspar.llm.labelled import training_sample
from foldspar.llm.network import Network
from foldspar.llm.word_vectors import FEATURE_WEIGHTS, POOLED_WIDTH, WordVectors
from foldspar.session import checked_broadcast, shuffle_cleanup

TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability of label 1, computed from the full text only.

        Ids are ignored, so duplicate rows get the same score. Empty and null texts are scored as
        texts with no words.
        """
        broadcast_model = checked_broadcast(spark, self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.network.probability(
                    broadcast_model.value.vectors.pooled(texts)
                )
            )

        return apply_text_udf(spark, predict_batch, "double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on at most ``max_training_rows`` labelled document ids.

    ``labels`` has a ``doc_id`` and a 0 or 1 in ``label_col``. Null and conflicting labels are
    ignored. If either class is missing, every text is scored with the smoothed positive rate,
    which is 0.5 when there are no labels.
    """
    spark = docs.sparkSession
    with shuffle_cleanup(spark):
        vectors = WordVectors.learn(docs)
    broadcast_vectors = checked_broadcast(spark, vectors)

    def pool_vectors(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * POOLED_WIDTH
        return arrays.to_binary_array(
            broadcast_vectors.value.pooled(texts).ravel(), offsets
        )

    sample = training_sample(docs, labels, label_col, max_training_rows)
    training_data = sample.select(
        "ticket", "label", apply_text_udf(spark, pool_vectors, "binary").alias("pooled")
    )
    features, targets = _collect_in_sample_order(training_data.toArrow())
    broadcast_vectors.destroy()
    return QualityModel(vectors, Network.fit(features, targets, FEATURE_WEIGHTS, seed))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column computed by ``QualityModel.score``."""
    return docs.withColumn("score", model.score(docs.sparkSession))


def _collect_in_sample_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled vectors and labels sorted by ``ticket``, copying each vector only once."""
    order = table["ticket"].to_numpy().argsort(kind="stable")
    positions = order.argsort()
    features = np.empty((len(table), POOLED_WIDTH), np.float32)
    for chunk in table["pooled"].chunks:
        chunk_positions, positions = np.split(positions, [len(chunk)])
        features[chunk_positions] = arrays.flat(chunk, np.float32)[0].reshape(
            -1, POOLED_WIDTH
        )
    return features, table["label"].to_numpy()[order]
