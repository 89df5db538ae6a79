"""Tests that both classifiers generalise to held-out rows. The toxic examples are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import quality, queries, toxicity
from shelfcast.llm.labelled import SampleConfig, sample_examples
from tests.llm.support import create_test_df, generate_text

LABEL_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)
SHORT_TRAINING_CONFIG = quality.TrainingConfig(steps=60)


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_held_out_accuracy(spark, medium_dir, query, label, n_folds, fold, threshold):
    scores = query(spark, medium_dir).toPandas()
    assert len(scores) == pq.read_metadata(f"{medium_dir}/documents.parquet").num_rows
    folds = scores["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds
    )
    assert (scores["held_out"] == (folds == fold)).all()
    assert (scores["predicted"] == (scores["score"] >= threshold)).all()
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    held_out = scores[scores["held_out"]].merge(labels)
    assert (held_out["predicted"] == held_out[label]).mean() >= 0.95


def test_fit_and_score_handle_edge_case_rows(spark):
    rows = [
        (i, generate_text(i, 40) + " ### dolt $$$" * 9 * (i % 2)) for i in range(60)
    ]
    label_rows = [(i, 1 - i % 2, i % 2) for i in range(61)]
    labels_df = create_test_df(spark, [*label_rows, (61, None, None)], LABEL_SCHEMA)
    long_text = generate_text(0, 200_000)
    edge_cases = [
        (60, None),
        (61, ""),
        (None, "no id"),
        rows[0],
        (62, long_text),
        (63, f"{long_text} DOLT!"),
    ]
    df = create_test_df(spark, rows + edge_cases)
    quality_col = quality.QualityClassifier.fit(
        df, labels_df, SHORT_TRAINING_CONFIG
    ).score("text")
    toxicity_col = toxicity.ToxicityClassifier.fit(df, labels_df).score("text")
    scores = {
        row[0]: row[1:]
        for row in df.select("doc_id", quality_col, toxicity_col).collect()
    }
    assert all(0 <= score <= 1 for pair in scores.values() for score in pair)
    assert scores[60] == scores[61]
    assert scores[62][0] > 0.7 > scores[1][0]
    assert scores[63][1] > 0.5 > scores[62][1]


@pytest.mark.parametrize(
    ("labels", "good", "toxic"), [([], 1, 0), ([0], 0, 0), ([1], 1, 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(labels, good, toxic):
    examples = (pa.array(["a"] * len(labels)), np.array(labels))
    texts = pa.array(["", "text"])
    network = quality.train_network(*examples, SHORT_TRAINING_CONFIG)
    model = toxicity.train_model(*examples, toxicity.Training())
    assert quality.predict_probabilities(network, texts) == pytest.approx(
        [good] * 2, abs=1e-3
    )
    assert toxicity.probabilities(model, texts) == pytest.approx([toxic] * 2, abs=1e-3)


def test_sample_respects_row_and_byte_limits(spark):
    df = create_test_df(spark, [(i, "x" * 10) for i in range(50)])
    labels_df = create_test_df(spark, [(i, 1, 0) for i in range(500)], LABEL_SCHEMA)
    configs = (
        SampleConfig(max_rows=20, max_bytes=1000),
        SampleConfig(max_rows=20, max_bytes=95),
    )
    columns = ("quality", "doc_id", "text")
    sizes = [
        sample_examples(config, df, labels_df, *columns).count() for config in configs
    ]
    assert sizes == [20, 9]


def test_quality_score_uses_full_text_and_is_batch_independent():
    texts = pa.array(
        [generate_text(i, 40).replace(" ", "!! " if i % 2 else " ") for i in range(40)]
    )
    network = quality.train_network(
        texts, 1.0 - np.arange(40) % 2, SHORT_TRAINING_CONFIG
    )
    inputs = [
        generate_text(1, 300),
        generate_text(1, 300) + " junk!!" * 3000,
        "",
        "ab" * 30,
        "ab" * 62,
    ]
    batched = quality.predict_probabilities(network, pa.array(inputs))
    assert batched[0] > 0.7 > batched[1]
    unbatched = [
        quality.predict_probabilities(network, pa.array([text]))[0] for text in inputs
    ]
    assert batched == pytest.approx(unbatched)


def test_distinct_words_with_same_stem_score_higher_than_repeated_word():
    forms = [f"grumblish{number}x" for number in range(1000, 1480)]
    toxic = [f"{forms[i]} {generate_text(i, 9)} {forms[i + 40]}" for i in range(40)]
    non_toxic = [
        f"{forms[i + 80] * (i < 60)} {generate_text(i, 9)}" for i in range(400)
    ]
    labels = np.array([1.0] * len(toxic) + [0.0] * len(non_toxic))
    model = toxicity.train_model(
        pa.array(toxic + non_toxic), labels, toxicity.Training()
    )
    inputs = pa.array(
        ["grumblisher grumblishest", "grumblisher grumblisher", "grumblisher", ""]
    )
    distinct_score, repeated_score, single_score, empty_score = toxicity.probabilities(
        model, inputs
    )
    assert distinct_score > 0.5 > repeated_score == single_score >= empty_score


def test_learns_toxic_pairs_when_stem_is_common_in_non_toxic_text():
    forms = [f"grumblish{number}x" for number in range(1000, 1240)]
    toxic = [f"{forms[i]} {generate_text(i, 9)} {forms[i + 20]}" for i in range(20)]
    non_toxic = [f"{forms[i + 40]} {generate_text(i, 9)}" for i in range(200)]
    labels = np.array([1.0] * len(toxic) + [0.0] * len(non_toxic))
    model = toxicity.train_model(
        pa.array(toxic + non_toxic), labels, toxicity.Training()
    )
    inputs = pa.array(["grumblisher grumblishest", "grumblisher"])
    pair_score, single_score = toxicity.probabilities(model, inputs)
    assert pair_score > 0.5 > single_score


def test_identity_swapping_removes_false_positives_on_neutral_mentions():
    # One identity term appears only in insults, so the baseline model learns it as a toxic signal.
    rng = random.Random(0)
    names = rng.choices(["dolts", "oafs"], k=40)
    insults = [
        f"Those atheists are {name}. {generate_text(i, 9)}"
        for i, name in enumerate(names)
    ]
    neutral = [f"Those people are here. {generate_text(i, 9)}" for i in range(160)]
    examples = pa.array(insults + neutral), np.array([1.0] * 40 + [0.0] * 160)
    inputs = pa.array(
        ["Those atheists are here.", "Those people are dolts.", "Men are oafs."]
    )
    debiased_config = toxicity.Training()
    baseline_config = replace(debiased_config, fairness=0)
    baseline = toxicity.probabilities(
        toxicity.train_model(*examples, baseline_config), inputs
    )
    debiased = toxicity.probabilities(
        toxicity.train_model(*examples, debiased_config), inputs
    )
    assert baseline[0] > 0.5
    assert debiased[0] < 0.1 and debiased[1:].min() > 0.5
