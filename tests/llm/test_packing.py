import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    find_fullest_combination,
    pack_chunks,
    plan_bins,
)
from shelfcast.llm.queries import load_tokenizer, sequence_packing
from tests.llm.support import create_test_df, generate_text


def assert_contiguous_packing(packed, capacity):
    for _, chunks in packed.sort_values("offset").groupby("sequence_id"):
        assert (chunks["offset"] == chunks["length"].cumsum() - chunks["length"]).all()
        assert chunks["length"].sum() <= capacity


@given(st.lists(st.integers(1, 30), max_size=9))
def test_bin_packing_finds_fullest_combination_and_assigns_every_chunk(lengths):
    subsets = (
        subset
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    fullest = find_fullest_combination(Counter(lengths), 30)
    assert sum(fullest.elements()) == max(
        total for total in map(sum, subsets) if total <= 30
    )
    plan = plan_bins(Counter(lengths), 30)
    assert sorted(
        n for bin_, count in plan for n in [*bin_.elements()] * count
    ) == sorted(lengths)


def test_plan_uses_fewer_bins_than_best_fit_decreasing():
    assert sum(n_bins for _, n_bins in plan_bins({4: 2000, 3: 4000}, 10)) == 2000


def test_packing_query_includes_every_token_exactly_once(
    spark, small_dir, library_tokenizer
):
    expected = []
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        token_ids = np.array([*library_tokenizer.encode(row["text"]).ids, 2], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                [
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                ]
            )
    packed = sequence_packing(spark, small_dir).toPandas()
    assert sorted(packed.values[:, :5].tolist()) == sorted(expected)
    assert_contiguous_packing(packed, 1024)
    assert packed["sequence_id"].nunique() <= 1.02 * math.ceil(
        packed["length"].sum() / 1024
    )


def test_edge_case_rows_are_packed_without_overlap(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(0, 3000)),
        *[(4, "a copy")] * 40,
    ]
    packed = pack_chunks(
        chunk_documents(create_test_df(spark, rows), load_tokenizer(), 16, 2), 16
    )
    chunks = packed.toPandas()
    sequences = assemble_sequences(packed).toPandas()
    assert_contiguous_packing(chunks, 16)
    assert (chunks["piece"] == 0).sum() == len(rows)
    tokens_by_sequence = dict(zip(sequences["sequence_id"], sequences["ids"]))
    for chunk in chunks.itertuples():
        assert list(
            tokens_by_sequence[chunk.sequence_id][chunk.offset :][: chunk.length]
        ) == list(chunk.ids)


def test_pack_chunks_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        pack_chunks(
            chunk_documents(create_test_df(spark, []), load_tokenizer(), 16, 2), 16
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_chunks(
            spark.range(1).selectExpr("id", "17 AS length", "0 AS offset"), 16, ["id"]
        )
