"""Learn from labelled documents and score whole texts in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled documents that a model is fitted on.
SAMPLE = 6000


def fold(folds: int) -> Column:
    """Fold of a document by its id, from 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE) -> DataFrame:
    """doc_id, text and label (0 or 1) of up to ``most`` labelled documents, drawn by a hash of their ids.

    Labels that are null are left out; of several labels for one id, the mean counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.avg(label).alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    drawn = drawn.withColumn("label", (F.col("label") >= 0.5).cast("float"))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE) -> tuple[pa.Array, np.ndarray]:
    """The texts and labels of :func:`labelled_texts`, read on the driver."""
    texts = labelled_texts(docs, labels, label, most).orderBy("doc_id", "text").toArrow()
    return texts["text"].combine_chunks(), texts["label"].to_numpy()


def scored(docs: DataFrame, scores: Callable[[pa.Array], np.ndarray], name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, which ``scores`` gives for a batch of texts."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(np.asarray(shared.value(batch["text"]), np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, name])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Adam:
    """Gradient steps for a dictionary of float32 arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, decay: float = 0.0):
        self.weights, self.rate, self.decay, self.steps = weights, rate, decay, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            g = g + self.decay * self.weights[k]
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            scale = np.sqrt(self.square[k] / (1 - 0.999**self.steps)) + 1e-8
            self.weights[k] -= (self.rate / (1 - 0.9**self.steps)) * self.mean[k] / scale
