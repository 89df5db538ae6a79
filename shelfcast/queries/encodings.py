"""Queries that target-encode ids with demand statistics and evaluate the encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.noise import add_jitter
from shelfcast.functions.statistics import (
    MEDIAN_STATISTICS,
    QUANTILE_STATISTICS,
    SPREAD_STATISTICS,
)
from shelfcast.models.learners import FEATURES, LABEL
from shelfcast.operators.encoding import (
    LOW_TAIL_FALLBACK,
    NO_FALLBACK,
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
    preview,
)
from shelfcast.operators.histograms import filter_labelled
from shelfcast.operators.weeks import encode_point_in_time
from shelfcast.plans import diagnostics
from shelfcast.queries import sql_parts as sql
from shelfcast.queries.columns import DECIMALS
from shelfcast.schema import DEMAND, ID_COLUMNS, REQUEST_ID, ROW_ID, WEEK
from shelfcast.scratch import scratch_path
from shelfcast.sources.tables import REQUESTS, read_history, read_requests, read_table

_ALL_STATISTICS = (*QUANTILE_STATISTICS, "range")
_ORDER_KEYS = ("o_orderstatus", "o_orderpriority", "o_orderdate", "o_custkey")


def category_lookup_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each id's median demand to the requests with no fallback, so unmatched ids get null."""
    encoder = QuantileTargetEncoder(fallback=NO_FALLBACK, allowEmpty=True)
    return encoder.fit(read_history(spark, sf_dir)).transform(
        read_requests(spark, sf_dir)
    )


CATEGORY_LOOKUP_JOIN_SQL = sql.target_encoding_sql(
    REQUESTS, "r.*", MEDIAN_STATISTICS, fallbacks={"median": None}
)


def encode_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each request's five ids as median demand, using the overall median for unseen ids."""
    return _encode_requests(
        spark, sf_dir, QuantileTargetEncoder(statistics=MEDIAN_STATISTICS)
    )


ENCODE_MEDIAN_SQL = sql.target_encoding_sql(REQUESTS, "id", MEDIAN_STATISTICS)


def encode_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode requests as 20 features: median, quartiles and range, each with its own fallback."""
    return _encode_requests(
        spark, sf_dir, QuantileTargetEncoder(statistics=SPREAD_STATISTICS)
    )


ENCODE_SPREAD_SQL = sql.target_encoding_sql(REQUESTS, "id", SPREAD_STATISTICS)


def encode_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode requests as 25 features: five quantiles per id, each with its own fallback."""
    encoder = QuantileTargetEncoder(statistics=QUANTILE_STATISTICS, decimals=DECIMALS)
    return _encode_requests(spark, sf_dir, encoder)


ENCODE_QUANTILES_SQL = sql.target_encoding_sql(
    REQUESTS, "id", QUANTILE_STATISTICS, decimals=DECIMALS
)


def fill_quantiles_p5(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode 25 quantile features, filling all but the median with the overall p5 for unseen ids."""
    encoder = QuantileTargetEncoder(
        statistics=QUANTILE_STATISTICS, fallback=LOW_TAIL_FALLBACK, decimals=DECIMALS
    )
    return _encode_requests(spark, sf_dir, encoder)


FILL_QUANTILES_P5_SQL = sql.target_encoding_sql(
    REQUESTS,
    "id",
    QUANTILE_STATISTICS,
    fallbacks=sql.LOW_TAIL_FALLBACKS,
    decimals=DECIMALS,
)


def encoded_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first ten requests and their 20 features before a long training run."""
    encoder = QuantileTargetEncoder(statistics=SPREAD_STATISTICS, allowEmpty=True)
    requests = read_requests(spark, sf_dir).select(REQUEST_ID, *ID_COLUMNS)
    return preview(encoder.fit(read_history(spark, sf_dir)), requests, [REQUEST_ID])


ENCODED_PREVIEW_SQL = sql.target_encoding_sql(
    "(FROM demand_requests ORDER BY id LIMIT 10)",
    "r.* EXCLUDE (semana)",
    SPREAD_STATISTICS,
)


def encoder_save_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload a fitted encoder, then use it to encode requests as 30 features."""
    path = scratch_path(spark, "encoder")
    encoder = QuantileTargetEncoder(statistics=_ALL_STATISTICS, decimals=DECIMALS)
    encoder.fit(read_history(spark, sf_dir)).save(path)
    encoding = QuantileTargetEncoderModel.load(path)
    encoded = encoding.transform(read_requests(spark, sf_dir))
    return encoded.select(REQUEST_ID, *encoding.getOutputCols())


ENCODER_SAVE_RELOAD_SQL = sql.target_encoding_sql(
    REQUESTS, "id", _ALL_STATISTICS, decimals=DECIMALS
)


def encode_mixed_key_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode the string, datetime and integer keys of orders, with price as the target."""
    orders = read_table(spark, sf_dir, "orders")
    encoder = QuantileTargetEncoder(
        inputCols=_ORDER_KEYS,
        labelCol="o_totalprice",
        statistics=SPREAD_STATISTICS,
        allowEmpty=True,
    )
    return (
        encoder.fit(orders)
        .transform(orders)
        .select("o_orderkey", *encoder.getOutputCols())
    )


ENCODE_MIXED_KEY_TYPES_SQL = sql.target_encoding_sql(
    "orders",
    "o_orderkey",
    SPREAD_STATISTICS,
    training="(FROM orders WHERE isfinite(o_totalprice))",
    keys=_ORDER_KEYS,
    target="o_totalprice",
)


def training_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training matrix: an ordered 20-feature vector and a label per labelled row."""
    training = filter_labelled(read_history(spark, sf_dir), DEMAND)
    encoding = QuantileTargetEncoder(statistics=SPREAD_STATISTICS, allowEmpty=True).fit(
        training
    )
    features = F.array(*encoding.getOutputCols()).alias(FEATURES)
    label = F.col(DEMAND).cast("double").alias(LABEL)
    return encoding.transform(training).select(ROW_ID, features, label)


TRAINING_FEATURE_VECTORS_SQL = f"""
SELECT row_id, [*COLUMNS(* EXCLUDE (row_id, label))] AS features, label
FROM ({sql.target_encoding_sql(sql.LABELLED_HISTORY, "row_id, demanda_uni_equil::DOUBLE AS label", SPREAD_STATISTICS)})"""


def jittered_training_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training row's five medians and the jittered values used to fit the forest."""
    training = filter_labelled(read_history(spark, sf_dir), DEMAND)
    encoded = QuantileTargetEncoder(allowEmpty=True).fit(training).transform(training)
    columns = [ROW_ID, DEMAND]
    for key in ID_COLUMNS:
        columns += [
            f"{key}_median",
            add_jitter(f"{key}_median", [ROW_ID]).alias(f"{key}_jittered"),
        ]
    return encoded.select(*columns)


def encode_from_past_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each history row with five point-in-time medians, using earlier weeks only."""
    encoded = encode_point_in_time(read_history(spark, sf_dir))
    return encoded.select(ROW_ID, WEEK, *[f"{key}_median" for key in ID_COLUMNS])


_PAST_MEDIAN = f"SELECT {sql.statistic_sql('median')} FROM demand_history p WHERE p.semana < r.semana"
_PAST_MEDIANS = ", ".join(
    f"coalesce(({_PAST_MEDIAN} AND p.{key} = r.{key}), ({_PAST_MEDIAN})) AS {key}_median"
    for key in ID_COLUMNS
)
ENCODE_FROM_PAST_WEEKS_SQL = (
    f"SELECT row_id, semana, {_PAST_MEDIANS} FROM demand_history r"
)


def encoding_holdout_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each id's median as a predictor on the training rows and on the latest week."""
    return diagnostics.encoding_errors(read_history(spark, sf_dir))


ENCODING_HOLDOUT_ERROR_SQL = f"""
WITH errors AS (
    SELECT feature, semana = max(semana) OVER () AS held_out, median_demand IS NULL AS falls_back,
           demanda_uni_equil - coalesce(
               median_demand, (SELECT {sql.statistic_sql("median")} FROM {sql.EARLIER_WEEKS})
           ) AS error
    FROM {sql.unpivot_sql(sql.DATED_HISTORY)}
    LEFT JOIN ({sql.category_statistics_sql(sql.EARLIER_WEEKS, MEDIAN_STATISTICS)}) USING (feature, category)
)
SELECT feature, count(*) FILTER (held_out) AS n_holdout,
       count(*) FILTER (held_out AND falls_back) AS n_fallback,
       avg(abs(error)) FILTER (NOT held_out) AS train_mae,
       avg(abs(error)) FILTER (held_out) AS holdout_mae,
       sqrt(avg(error * error) FILTER (held_out)) AS holdout_rmse
FROM (SELECT unnest({list(ID_COLUMNS)}) AS feature) LEFT JOIN errors USING (feature) GROUP BY 1"""


def quantile_band_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often the latest week's demand falls within the earlier weeks' quantile bands."""
    return diagnostics.band_coverage(read_history(spark, sf_dir))


_BOUNDS = sql.target_encoding_sql(
    sql.LATEST_WEEK,
    f"{DEMAND} AS y",
    QUANTILE_STATISTICS,
    training=sql.EARLIER_WEEKS,
    decimals=DECIMALS,
)
_BAND_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS feature, '{band}' AS band, count(*) FILTER (y < {key}_{low}) AS n_below,
           count(*) FILTER (y BETWEEN {key}_{low} AND {key}_{high}) AS n_inside,
           count(*) FILTER (y > {key}_{high}) AS n_above
    FROM bounds"""
    for key in ID_COLUMNS
    for band, (low, high) in diagnostics.BANDS.items()
)
QUANTILE_BAND_COVERAGE_SQL = f"""
WITH bounds AS MATERIALIZED ({_BOUNDS})
SELECT *, n_inside / nullif(n_below + n_inside + n_above, 0) AS coverage FROM ({_BAND_COUNTS})"""


def encoding_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift in each id's median demand between earlier weeks and the latest week."""
    return diagnostics.median_drift(read_history(spark, sf_dir))


ENCODING_DRIFT_SQL = f"""
SELECT feature, category, e.n_rows AS n_earlier, l.n_rows AS n_latest,
       e.median_demand AS median_earlier, l.median_demand AS median_latest,
       l.median_demand - e.median_demand AS median_shift
FROM ({sql.category_statistics_sql(sql.EARLIER_WEEKS, MEDIAN_STATISTICS)}) e
JOIN ({sql.category_statistics_sql(sql.LATEST_WEEK, MEDIAN_STATISTICS)}) l USING (feature, category)"""


def _encode_requests(
    spark: SparkSession, sf_dir: str, encoder: QuantileTargetEncoder
) -> DataFrame:
    encoded = encoder.fit(read_history(spark, sf_dir)).transform(
        read_requests(spark, sf_dir)
    )
    return encoded.select(REQUEST_ID, *encoder.getOutputCols())
