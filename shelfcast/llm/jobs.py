"""Corpus processing jobs that read and write Parquet. Rerunning a job overwrites its output.

Documents must have ``doc_id`` and ``text``. Jobs that filter or edit them preserve other columns.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast import files
from shelfcast.llm.bpe import BpeTokenizer
from shelfcast.llm.exact_dedup import Snapshot, find_duplicate_groups, ingest
from shelfcast.llm.line_dedup import delete_repeated_lines
from shelfcast.llm.minhash import MinMaxHash, drop_near_duplicates
from shelfcast.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.queries import (
    END_OF_DOCUMENT,
    QUALITY_THRESHOLD,
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
)
from shelfcast.llm.toxicity import ToxicityClassifier
from shelfcast.scratch import releases_scratch
from shelfcast.sources.outputs import require_separate, write_table


@releases_scratch
def screen(
    spark: SparkSession,
    documents_path: str,
    examples_path: str,
    output_path: str,
    toxic_from: float = TOXICITY_THRESHOLD,
    good_from: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter out toxic and low-quality documents.

    Both classifiers are trained on example documents with 0/1 ``toxic`` and ``quality`` labels.
    """
    require_separate(spark, output_path, documents_path, examples_path)
    examples = spark.read.parquet(examples_path)
    is_non_toxic = ToxicityClassifier.fit(examples, examples).score("text") < toxic_from
    is_high_quality = (
        QualityClassifier.fit(examples, examples).score("text") >= good_from
    )
    return write_table(
        spark.read.parquet(documents_path).filter(is_non_toxic & is_high_quality),
        output_path,
    )


@releases_scratch
def group_copies(
    spark: SparkSession, batch_path: str, store_path: str, output_path: str
) -> DataFrame:
    """Ingest a batch into the snapshot store and write exact duplicate groups across all batches.

    Ingestion is idempotent, keyed on the batch path. Incomplete snapshots from failed runs are
    ignored. The store does not support concurrent writers.
    """
    require_separate(spark, output_path, batch_path, store_path)
    require_separate(spark, store_path, batch_path)
    batch_id = hashlib.sha256(
        files.qualify_path(spark, batch_path).encode()
    ).hexdigest()[:16]
    commit_markers = files.glob(spark, f"{store_path}/*/_COMPLETE")
    snapshot_paths = [marker.removesuffix("/_COMPLETE") for marker in commit_markers]
    snapshots = [Snapshot.open(spark, path) for path in snapshot_paths]
    if not any(path.endswith(batch_id) for path in snapshot_paths):
        attempt_path = (
            f"{store_path}/{len(snapshots):08}-{uuid.uuid4().hex[:8]}-{batch_id}"
        )
        snapshots.append(
            ingest(spark.read.parquet(batch_path), attempt_path, snapshots)
        )
    return write_table(find_duplicate_groups(snapshots), output_path)


@releases_scratch
def dedup_lines(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    min_lines: int = 3,
    min_words: int = 50,
) -> DataFrame:
    """Deduplicate long spans of consecutive lines, keeping the first occurrence."""
    require_separate(spark, output_path, documents_path)
    documents = spark.read.parquet(documents_path)
    return write_table(
        delete_repeated_lines(documents, min_lines, min_words), output_path
    )


@releases_scratch
def dedup_near(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    shingle_words: int = MinMaxHash.shingle_words,
    threshold: float = MinMaxHash.threshold,
) -> DataFrame:
    """Drop near-duplicate documents, keeping the first in each group."""
    require_separate(spark, output_path, documents_path)
    documents = spark.read.parquet(documents_path)
    hasher = MinMaxHash(shingle_words, threshold)
    return write_table(drop_near_duplicates(documents, hasher), output_path)


@releases_scratch
def pack(
    spark: SparkSession,
    documents_path: str,
    tokenizer_path: str,
    output_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize the documents and write them as packed training sequences."""
    require_separate(spark, output_path, documents_path)
    tokenizer = BpeTokenizer.from_file(tokenizer_path)
    chunks = chunk_documents(
        spark.read.parquet(documents_path), tokenizer, capacity, end_id
    )
    return write_table(assemble_sequences(pack_chunks(chunks, capacity)), output_path)
