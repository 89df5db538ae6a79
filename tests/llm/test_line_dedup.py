import random

import pytest

from shelfcast.llm.line_dedup import delete_repeated_lines
from shelfcast.llm.queries import line_dedup
from tests.llm.support import create_test_df, generate_text
from tests.support import executed_plans, find_plan_nodes, collect_sorted_rows

LONG_LINE = generate_text(0, 50)


def test_handles_duplicate_spans_blank_lines_and_edge_case_rows(spark):
    cases = [
        (1, f"a\nb\nc\nd\ne\n{LONG_LINE}\nf", None, 0),
        (2, "x\nb\n\n  c\r\nd\n\ny", "x\n\ny", 3),
        (3, "a\nb\nz\nd\ne", None, 0),
        (4, f"own\ne\n{LONG_LINE}\nf\nend", "own\nend", 3),
        (5, "a\nb\nc\nd", "", 4),
        (5, "a\nb\nc\nd", "", 4),
        (6, "la\n" * 20_000 + "fine", "la\nfine", 19_999),
        (7, generate_text(1, 49), None, 0),
        (8, generate_text(1, 49), None, 0),
        (9, "\n\n\n\n", None, 0),
        (10, "\n\n\n\n", None, 0),
        (11, "", None, 0),
        (12, None, None, 0),
        (None, "a\nb\nc", None, 0),
    ]
    df = create_test_df(spark, [case[:2] for case in cases])
    result = delete_repeated_lines(df)
    assert result.columns == [*df.columns, "lines_deleted"]
    expected = [
        (i, text if deduped is None else deduped, n, "row")
        for i, text, deduped, n in cases
    ]
    actual = collect_sorted_rows(
        result.select("doc_id", "text", "lines_deleted", "row")
    )
    assert actual == expected[-1:] + expected[:-1]


def test_removes_three_line_spans_only_after_first_occurrence(spark):
    rng = random.Random(0)
    documents = [rng.choices("abcdefg", k=rng.randint(0, 14)) for _ in range(60)]
    documents += [["hot", "shared", "passage", str(i)] for i in range(600)]
    seen, expected = set(), []
    for doc_id, lines in enumerate(documents):
        deleted = set()
        for start, span in enumerate(zip(lines, lines[1:], lines[2:])):
            deleted |= {start, start + 1, start + 2} if span in seen else set()
            seen.add(span)
        expected.append(
            (doc_id, "\n".join(x for i, x in enumerate(lines) if i not in deleted))
        )
    result = delete_repeated_lines(
        create_test_df(spark, enumerate(map("\n".join, documents)))
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == expected


def test_query_uses_no_python_operators_and_preserves_distinct_lines(spark, small_dir):
    with executed_plans(spark) as plans:
        result = line_dedup(spark, small_dir).collect()
    assert not find_plan_nodes(plans, "Python|Arrow|Pandas|ExistingRDD")
    source = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    lines = [
        {x.strip() for row in rows for x in row.text.split("\n")}
        for rows in (source, result)
    ]
    assert len(result) == len(source) and lines[0] - {""} == lines[1] - {""}
    assert sum(row.lines_deleted for row in result) > 0


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError, match="at least one line"):
        delete_repeated_lines(create_test_df(spark, []), min_lines=0)
