"""Predefined corpus queries over a folder of ``<table>.parquet``, using production settings.

Each query applies one operator to a full table and returns one compact row per input row or chunk,
with digests in place of large outputs such as token ids.
"""

import hashlib
import os
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import list_offsets
from shelfcast.llm.bpe import BpeTokenizer
from shelfcast.llm.capture_index import build_capture_index
from shelfcast.llm.exact_dedup import find_exact_duplicate_groups
from shelfcast.llm.labelled import in_fold
from shelfcast.llm.language_model import score_documents
from shelfcast.llm.line_dedup import delete_repeated_lines
from shelfcast.llm.minhash import MinMaxHash, find_near_duplicate_groups
from shelfcast.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from shelfcast.llm.packing import chunk_documents, pack_chunks
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.toxicity import ToxicityClassifier
from shelfcast.llm.warc import read_archives, write_archives
from shelfcast.scratch import scratch_path
from shelfcast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


@cache
def load_tokenizer(folder: str | None = None) -> BpeTokenizer:
    """Load the production tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return BpeTokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in the training sequences and the CRC-32 of its token ids."""
    documents = read_table(spark, folder, "documents")
    tokenizer = load_tokenizer()
    chunks = chunk_documents(
        documents, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT, as_bytes=True
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document; return its token count and the SHA-256 of both results."""
    tokenizer = load_tokenizer()
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (3-word shingles, Jaccard similarity >= 0.85)."""
    hasher = MinMaxHash(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(read_table(spark, folder, "documents"), hasher)


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges and near-duplicate group within its label (cosine >= 0.98)."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, NNDescentConfig(threshold=0.98)
    ).groups


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate spans of three lines or fifty words, keeping the first occurrence."""
    return delete_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 25% of the labels."""
    return _classify(
        spark, folder, QualityClassifier, in_fold("doc_id", 4, 2), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out 20% of the labels."""
    return _classify(
        spark, folder, ToxicityClassifier, in_fold("doc_id", 5, 0), TOXICITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the documents."""
    return score_documents(
        read_table(spark, folder, "documents"), in_fold("doc_id", 5, 1)
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the capture index."""
    archives = write_archives(
        read_table(spark, folder, "pages"), scratch_path(spark, "archives")
    )
    return build_capture_index(read_archives(archives, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicate_groups(read_table(spark, folder, "documents"))


EXACT_DEDUP_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY text ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM bare
"""


def _classify(
    spark: SparkSession,
    folder: str,
    classifier: type[QualityClassifier | ToxicityClassifier],
    held_out: Column,
    threshold: float,
) -> DataFrame:
    documents = read_table(spark, folder, "documents")
    model = classifier.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    score = model.score("text").alias("score")
    scores = documents.select("doc_id", held_out.alias("held_out"), score)
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _ids_sha256(rows: pa.Array) -> pa.Array:
    """Return the SHA-256 of each row's token ids, encoded as little-endian uint32 values."""
    ids = rows.flatten().to_numpy().astype("<i4", copy=False)
    digests = [
        hashlib.sha256(ids[start:end]) for start, end in pairwise(list_offsets(rows))
    ]
    return pa.array([digest.hexdigest() for digest in digests], pa.string())
