import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import minhash
from shelfcast.llm.components import EDGES_PER_TASK, connected_components
from shelfcast.llm.minhash import (
    SHINGLES_PER_BLOCK,
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfcast.llm.queries import minhash_near_dedup
from tests.llm.support import (
    find_connected_components,
    create_test_df,
    generate_text,
    split_words,
)
from tests.support import configured, collect_sorted_rows


def brute_force_deduplicate(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if (n_shared := len(shingles_a & shingles_b))
        and 100 * n_shared >= 85 * len(shingles_a | shingles_b)
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (i, len(shingles[i]), components[i], components[i] == i) for i in shingles
    )


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_minhash_query_matches_brute_force(spark, small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = brute_force_deduplicate(zip(documents["doc_id"], documents["text"]))
    assert collect_sorted_rows(minhash_near_dedup(spark, small_dir)) == expected


def test_small_tiles_handle_hot_buckets_chains_and_edge_cases(spark):
    chain = [generate_text(1, 100)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], step, 2))
    # Near-duplicate pairs that do not match any other document in their hot buckets.
    variants = [
        apply_random_edits(generate_text(2, 100), seed, 2) for seed in range(40)
    ]
    near_duplicates = [
        apply_random_edits(text, 100 + seed, 2) for seed, text in enumerate(variants)
    ]
    at_threshold = [" ".join(map(str, range(n_words))) for n_words in (19, 22, 26)]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "a b",
        "A\x0bB",
        "É",
        "é",
        "a\xa0b",
        generate_text(3, 60_000),
    ]
    texts = (
        chain
        + variants
        + near_duplicates
        + at_threshold
        + edge_cases
        + [edge_cases[-1] + " x"]
        + ["hot copy"] * 600
    )
    rows = list(zip(random.Random(0).sample(range(-999, 2**40), len(texts)), texts))
    with configured(spark, {SHINGLES_PER_BLOCK.key: 5000}):
        groups = find_near_duplicate_groups(
            create_test_df(spark, rows), MinMaxHash(3, 0.85)
        )
    assert collect_sorted_rows(groups) == brute_force_deduplicate(rows)


def test_prunes_templated_pages_without_missing_duplicates(spark):
    template = generate_text(5, 160)

    def build_page(page_id, n_unique_words):
        return " ".join(
            [
                template,
                *[f"own{page_id}-{position}" for position in range(n_unique_words)],
            ]
        )

    pages = [build_page(page_id, 20) for page_id in range(400)]
    near_duplicates = [build_page(0, 19), build_page(1, 24)]
    # The shared template alone makes the first page a near duplicate of the next two.
    short_pages = [
        build_page(400, 13),
        build_page(401, 14),
        build_page(402, 14),
        build_page(403, 15),
    ]
    rows = list(enumerate(pages + near_duplicates + short_pages))
    with (
        configured(spark, {SHINGLES_PER_BLOCK.key: 5000}),
        mock.patch.object(
            minhash, "compare_in_tiles", wraps=minhash.compare_in_tiles
        ) as compare_spy,
    ):
        groups = find_near_duplicate_groups(
            create_test_df(spark, rows), MinMaxHash(3, 0.85)
        )
    assert collect_sorted_rows(groups) == brute_force_deduplicate(rows)
    assert groups.filter("NOT kept").count() == 4
    fresh_ids = compare_spy.call_args.args[0].filter("fresh").select("id").distinct()
    assert fresh_ids.count() < 20


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    text = generate_text(4, 200)
    df = create_test_df(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, apply_random_edits(text, 0, 1)),
            (3, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "id")) == [
        (None, "id"),
        (1, "id"),
        (3, "id"),
    ]


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    hasher = MinMaxHash()
    pairs = [
        np.arange(90) + base + shift
        for base in range(0, 10**5, 200)
        for shift in (0, 10)
    ]
    signatures = hasher.signatures(
        np.concatenate(pairs).astype(np.uint64), np.arange(1001) * 90
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches.shape[1] == 2 * hasher.n_permutations
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.8] * 2, abs=0.01
    )
    assert matches.mean(axis=1).var() < 1.2 * 0.8 * 0.2 / matches.shape[1]


def test_batch_of_blank_texts_has_no_buckets():
    assert MinMaxHash().sketches(pa.array(["", " "])).field("buckets").to_pylist() == [
        [],
        [],
    ]


def test_connected_components_merge_across_tasks(spark):
    ids = random.Random(0).sample(range(1000), 700)
    edges = [
        *zip(ids[:12], ids[1:13]),
        *[(ids[20], neighbour) for neighbour in ids[20:]],
    ]
    random.Random(1).shuffle(edges)
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    with configured(spark, {EDGES_PER_TASK.key: 400}):
        actual = dict(connected_components(edges_df).collect())
    assert actual == {
        node: root
        for node, root in find_connected_components(ids, edges).items()
        if node != root
    }
