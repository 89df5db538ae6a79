"""Pieces of DuckDB SQL that several of the ``*_SQL`` definitions share.

A definition states a query's result in the plainest way, over views named after the tables. The
tests hold each query against its definition.
"""

from collections.abc import Mapping, Sequence

from shelfcast.queries.columns import STATISTIC_NAMES
from shelfcast.schema import DEMAND, HISTORY_COLUMNS, ID_COLUMNS

LABELLED_HISTORY = "(FROM demand_history WHERE demanda_uni_equil IS NOT NULL)"
DATED_HISTORY = f"(FROM {LABELLED_HISTORY} WHERE semana IS NOT NULL)"
EARLIER_WEEKS = (
    f"(FROM {DATED_HISTORY} WHERE semana < (SELECT max(semana) FROM {DATED_HISTORY}))"
)
LATEST_WEEK = (
    f"(FROM {DATED_HISTORY} WHERE semana = (SELECT max(semana) FROM {DATED_HISTORY}))"
)

LATEST_REVISIONS = f"""(
    SELECT row_id, {", ".join(HISTORY_COLUMNS)}, revision_id FROM demand_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revision_id DESC) = 1
)"""
REVISED_HISTORY = f"""(
    SELECT *, NULL::BIGINT AS revision_id FROM demand_history
    WHERE row_id NOT IN (SELECT row_id FROM demand_revisions)
    UNION ALL FROM {LATEST_REVISIONS}
)"""

LOW_TAIL_FALLBACKS = {"25pct": "5pct", "75pct": "5pct", "95pct": "5pct"}

MEASURE_MEDIANS = """
    count(*) AS n_rows,
    median(venta_uni_hoy::DOUBLE) AS median_sales,
    median(dev_uni_proxima::DOUBLE) AS median_return,
    median(demanda_uni_equil::DOUBLE) AS median_demand"""


def statistic_sql(name: str, target: str = DEMAND, decimals: int | None = None) -> str:
    """The aggregate for ``median``, ``<percent>pct``, ``min``, ``max`` or ``range``."""
    if name in ("min", "max"):
        value = f"{name}({target})"
    elif name == "range":
        value = f"max({target})::DOUBLE - min({target})::DOUBLE"
    else:
        percent = 50 if name == "median" else int(name.removesuffix("pct"))
        value = f"quantile_cont({target}::DOUBLE, {percent / 100})"
    return value if decimals is None else f"round({value}, {decimals})"


def unpivot_sql(rows: str, features: Sequence[str] = ID_COLUMNS) -> str:
    """``rows`` once per feature, with the columns ``feature`` and ``category``."""
    parts = [
        f"SELECT '{name}' AS feature, {name} AS category, * FROM {rows}"
        for name in features
    ]
    return f"({' UNION ALL '.join(parts)})"


def statistic_list_sql(statistics: Sequence[str], decimals: int | None = None) -> str:
    """The row count and the statistics of demand, under their report names."""
    named = [
        f"{statistic_sql(s, decimals=decimals)} AS {STATISTIC_NAMES[s]}"
        for s in statistics
    ]
    return ", ".join(["count(*) AS n_rows", *named])


def category_statistics_sql(
    rows: str,
    statistics: Sequence[str],
    decimals: int | None = None,
    overall: bool = False,
) -> str:
    """``statistic_list`` for every id among the labelled ``rows``, and optionally for them all."""
    labelled = f"(FROM {rows} WHERE {DEMAND} IS NOT NULL)"
    aggregates = statistic_list_sql(statistics, decimals)
    by_id = f"""
        SELECT feature, category, {aggregates} FROM {unpivot_sql(labelled)}
        WHERE category IS NOT NULL GROUP BY 1, 2"""
    whole = f"SELECT 'overall', NULL, {aggregates} FROM {labelled} HAVING count(*) > 0"
    return f"{by_id} UNION ALL {whole}" if overall else by_id


def target_encoding_sql(
    rows: str,
    keep: str,
    statistics: Sequence[str],
    *,
    training: str = LABELLED_HISTORY,
    keys: Sequence[str] = ID_COLUMNS,
    target: str = DEMAND,
    fallbacks: Mapping[str, str | None] | None = None,
    decimals: int | None = None,
) -> str:
    """The ``keep`` columns of ``rows``, aliased ``r``, and each statistic of each key.

    ``fallbacks`` names the overall statistic that fills a gap, where it is not the same one.
    """
    aggregates = ", ".join(
        f'{statistic_sql(s, target, decimals)} AS "{s}"' for s in statistics
    )
    columns, joins = [keep], []
    for key in keys:
        per_key = f"(SELECT {key} AS category, {aggregates} FROM training GROUP BY 1) by_{key}"
        joins.append(f"LEFT JOIN {per_key} ON r.{key} = by_{key}.category")
        for name in statistics:
            source = (fallbacks or {}).get(name, name)
            fallback = f'(SELECT "{source}" FROM overall)' if source else "NULL"
            columns.append(f'coalesce(by_{key}."{name}", {fallback}) AS {key}_{name}')
    return f"""
        WITH training AS MATERIALIZED (FROM {training}),
             overall AS (SELECT {aggregates} FROM training)
        SELECT {", ".join(columns)} FROM {rows} r {" ".join(joins)}"""


def csv_lines_sql(table: str) -> str:
    """The lines of a line archive with their ``fields``, the ``header`` and ``is_data``."""
    return f"""(
        SELECT *, first(fields) OVER file AS header, row_number() OVER file = 1 AS is_header,
               NOT is_header AND line_text <> '' AS is_data
        FROM (
            SELECT *, list_transform(
                regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
                lambda f: trim(replace(regexp_replace(f, '^ *"(.*)" *$', '\\1'), '""', '"'), ' ')
            ) AS fields
            FROM {table}
        )
        WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    )"""


def parse_integer_sql(value: str) -> str:
    return f"if(regexp_full_match({value}, '[+-]?[0-9]+'), try_cast({value} AS BIGINT), NULL)"


def csv_validation_sql(table: str, fields: Sequence[str]) -> str:
    """``csv_lines`` with each field as an integer, and with what is wrong with the line."""
    values = {field: f"fields[list_position(header, '{field}')]" for field in fields}
    numbers = [
        f"{parse_integer_sql(value)} AS {field.lower()}"
        for field, value in values.items()
    ]
    junk = [
        f"({text} NOT IN ('', 'NA') AND {parse_integer_sql(text)} IS NULL)"
        for text in values.values()
    ]
    absent = [f"(NOT list_contains(header, '{field}'))::INT" for field in fields]
    return f"""(
        SELECT file_name, line_no, line_text, is_header, is_data, {", ".join(numbers)},
               {" + ".join(absent)} AS n_missing_columns,
               len(fields) <> len(header) AS wrong_count,
               coalesce({" OR ".join(junk)}, false) AS has_junk
        FROM {csv_lines_sql(table)}
    )"""


def csv_records_sql(table: str, fields: Sequence[str]) -> str:
    """The data lines of ``csv_checked``, with ``id``: their position from 0."""
    return f"""(
        SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS id, *
        FROM {csv_validation_sql(table, fields)} WHERE is_data
    )"""
