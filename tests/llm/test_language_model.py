import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.hmm import HiddenMarkov
from shelfcast.llm.language_model import BLOCK_BYTES, TrainingConfig, score_documents
from shelfcast.llm.queries import language_model_scores
from tests.llm.support import create_test_df, generate_text, split_words
from tests.support import configured, collect_sorted_rows


def expected_unigram_scores(rows, is_held_out):
    tokenized = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for i, tokens in tokenized if not is_held_out(i) for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
            ),
        )
        for doc_id, tokens in tokenized
    ]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    probs = [
        rng.dirichlet(np.ones(size), rows) for size, rows in ((3, None), (3, 3), (4, 3))
    ]
    model = HiddenMarkov(probs[0], probs[1], probs[2].T)
    sequences = [[1, 3], [0, 2, 2, 1, 3], [2]]
    log_likelihoods = []
    counts = HiddenMarkov(*map(np.zeros_like, model))
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        indices = (
            (paths[:, :1],),
            (paths[:, :-1], paths[:, 1:]),
            (np.array([symbols]), paths),
        )
        path_probs = np.hstack([table[idx] for table, idx in zip(model, indices)]).prod(
            axis=1
        )
        log_likelihoods.append(np.log10(path_probs.sum()))
        for table, idx in zip(counts, indices):
            np.add.at(table, idx, path_probs[:, None] / path_probs.sum())
    packed = np.concatenate(sequences), np.array([0, 2, 7, 8])
    assert model.log10_likelihoods(*packed) == pytest.approx(log_likelihoods)
    for actual, expected in zip(model.expected_counts(*packed), counts):
        np.testing.assert_allclose(actual, expected)


def test_counts_are_exact_and_hmm_beats_unigram_on_held_out_text(spark, small_dir):
    documents = (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    rows = zip(documents["doc_id"], documents["text"])
    with configured(spark, {BLOCK_BYTES.key: 50_000}):
        scores = collect_sorted_rows(language_model_scores(spark, small_dir))
    expected = expected_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    assert [row[:-1] for row in scores] == expected
    unigram_score, hmm_score = np.sum([row[-2:] for row in scores if row[1]], axis=0)
    assert 0 > hmm_score > 0.97 * unigram_score


def test_single_state_hmm_matches_unigram_on_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        *[(3, "A a\x0bÉ")] * 2,
        (4, generate_text(0, 30_000)),
    ]
    rows += [(8, "é a unseen"), (9, " ")]
    config = TrainingConfig(n_states=1, iterations=1)
    scores = collect_sorted_rows(
        score_documents(create_test_df(spark, rows), F.col("doc_id") > 7, config)
    )
    assert [row[:-1] for row in scores] == expected_unigram_scores(
        rows, lambda i: (i or 0) > 7
    )
    assert [row[-1] for row in scores] == pytest.approx([row[-2] for row in scores])


@pytest.mark.parametrize("rows", [[], [(1, "all held out")]])
def test_handles_empty_training_set(spark, rows):
    scores = score_documents(
        create_test_df(spark, rows), F.lit(True), TrainingConfig(iterations=1)
    )
    assert (
        collect_sorted_rows(scores)
        == [(1, True, 4, 0, 0, 0, pytest.approx(0))][: len(rows)]
    )
