"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. Both
classifiers are trained on the labelled documents in that directory. Each stage's output is
materialized before the next stage reads it, so losing an executor recomputes at most part of one
stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.line_dedup import delete_repeated_lines
from shelfcast.llm.minhash import drop_near_duplicates
from shelfcast.llm.packing import chunk_documents, pack_chunks
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.queries import (
    END_OF_DOCUMENT,
    QUALITY_THRESHOLD,
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
    load_tokenizer,
)
from shelfcast.llm.toxicity import ToxicityClassifier
from shelfcast.scratch import materialize
from shelfcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null text is scored as an empty string."""
    model = ToxicityClassifier.fit(*_read_documents_and_labels(spark, sf_dir))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality. Null text is scored as an empty string."""
    model = QualityClassifier.fit(*_read_documents_and_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence, and update ``n_chars``.

    Documents left blank by deduplication are dropped. Those already null or blank are kept.
    """
    metadata = F.struct("*").dropFields("text").alias("rest")
    deduped_df = delete_repeated_lines(docs.select("doc_id", "text", metadata))
    is_changed = F.col("lines_deleted") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, and all documents with no words."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    Null or empty text produces a single chunk containing only the end-of-document token.
    """
    chunks_df = chunk_documents(
        docs, load_tokenizer(), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack_chunks(chunks_df, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
