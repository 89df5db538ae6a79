"""Labelled examples for the classifiers: folds, and a bounded sample to fit on."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sanitize_text
from shelfcast.scratch import materialize

Model = TypeVar("Model")


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves this remainder. False for null."""
    return (F.crc32(F.col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleConfig:
    """The bounds of what a classifier is fitted on: whole texts, taken in the order of a hash."""

    max_rows: int
    max_bytes: int


def sample_examples(
    sample: SampleConfig,
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """The sample's ``text`` and ``label``, in one partition and in a fixed order.

    Only labels 0 and 1 count, and 1 wins if an id has both. A null text is empty, repeated rows
    count once, and a text that alone would take an eighth of ``max_bytes`` is passed over.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    order = [F.xxhash64("id"), F.col("id")]
    chosen = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").hint("merge"), "id", "left_semi")
        .orderBy(*order)
        .limit(sample.max_rows)
    )
    examples = texts.join(F.broadcast(chosen), "id").withColumn(
        "size", F.octet_length("text")
    )
    examples = materialize(examples.distinct(), "examples")

    in_order = Window.partitionBy(F.lit(0)).orderBy(*order, "text")
    return (
        examples.filter(F.col("size") <= sample.max_bytes // 8)
        .withColumns(
            {"bytes": F.sum("size").over(in_order), "rank": F.rank().over(in_order)}
        )
        .filter(
            (F.col("bytes") <= sample.max_bytes) & (F.col("rank") <= sample.max_rows)
        )
        .coalesce(1)
        .select("text", "label")
    )


def fit_in_task(
    examples: DataFrame, train: Callable[[pa.Array, np.ndarray], Model]
) -> Model:
    """Run ``train`` on the texts and labels of ``draw_examples``, and fetch only the model."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            texts, labels = pa.concat_batches(batches).columns
            yield pa.record_batch(
                {"model": [cloudpickle.dumps(train(texts, labels.to_numpy()))]}
            )

    for (model,) in examples.mapInArrow(fit, "model binary").collect():
        return pickle.loads(model)
    return train(pa.array([], pa.string()), np.zeros(0))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, np.float64))
