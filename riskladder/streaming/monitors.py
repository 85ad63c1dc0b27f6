"""Streaming monitors. Each processes all available input and returns its table; call it again to resume.

Results are independent of arrival order and micro-batch boundaries. Rows are pre-aggregated before the shuffle,
so high-volume days, models and applications do not become hot keys, and neither do repeatedly delivered events.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskladder.domain import CLASSES
from riskladder.functions.frames import aggregate
from riskladder.functions.sql import bucket_index, ratio_or_zero, sum_exprs
from riskladder.operators.metrics import HAS_VALID_LABELS
from riskladder.operators.scaling import Scaler
from riskladder.operators.scoring import RuleScorer, compute_score_cutoffs
from riskladder.sources.storage import read_json, read_json_or_empty, write_json
from riskladder.streaming.upserts import UpsertTable

# New applications have no outcome, so use overall score percentiles that approximate the usual band sizes.
FROZEN_CUT_PERCENTS = (49, 70, 80, 90)

_SCORE_SCHEMA = "application_id bigint, event_id bigint, n_events bigint, is_new boolean, score double"
_SALTS_PER_EVENT = 64


def update_daily_band_shares(
    applications: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Update daily counts and shares of deduplicated events per band. Ranges and cutoffs are fixed on the first run."""
    spark = applications.sparkSession
    params_path = f"{output_dir}/frozen.json"
    if not read_json_or_empty(spark, params_path):
        scorer = RuleScorer.fit(applications)
        cutoffs = compute_score_cutoffs(
            scorer.scored(applications), FROZEN_CUT_PERCENTS
        )
        write_json(
            spark, params_path, {"ranges": asdict(scorer.ranges), "cuts": cutoffs}
        )
    params = read_json(spark, params_path)

    events = feed.filter("submitted_at IS NOT NULL")
    scored = RuleScorer(Scaler(**params["ranges"])).scored(
        events, "event_id", "date(submitted_at) AS submitted_on"
    )
    banded = scored.selectExpr(
        "event_id", "submitted_on", f"{bucket_index('score', params['cuts'])} AS band"
    )
    keys = ["submitted_on", "band"]
    counts = aggregate(_deduplicate_events(banded), keys, "count(*) AS n_events")
    share_expr = (
        "n_events / sum(n_events) OVER (PARTITION BY submitted_on) AS day_share"
    )
    return (
        UpsertTable(spark, counts.schema.toDDL(), keys, output_dir)
        .catch_up(counts)
        .read()
        .selectExpr("*", share_expr)
    )


def get_score_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that ``upsert_latest_scores`` maintains in ``output_dir``."""
    return UpsertTable(spark, _SCORE_SCHEMA, ["application_id"], output_dir)


def upsert_latest_scores(
    applications: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert each application's score from its latest event, falling back to its stored row if it has no events.

    The latest event has the greatest ``submitted_at`` (nulls sort earliest), with ties going to the larger event id.
    """
    spark = applications.sparkSession
    params_path = f"{output_dir}/frozen.json"
    table = get_score_table(spark, output_dir)
    if not read_json_or_empty(spark, params_path):
        scorer = RuleScorer.fit(applications)
        default_exprs = (
            "bigint(NULL) AS event_id",
            "0L AS n_events",
            "false AS is_new",
        )
        table.start_with(
            applications.selectExpr(
                "application_id", *default_exprs, f"{scorer.score} AS score"
            )
        )
        write_json(spark, params_path, {"ranges": asdict(scorer.ranges)})
    scorer = RuleScorer(Scaler(**read_json(spark, params_path)["ranges"]))

    events = feed.selectExpr(
        "event_id", "application_id", "submitted_at", f"{scorer.score} AS score"
    )
    latest_events = aggregate(
        _deduplicate_events(events),
        ["application_id"],
        "max(struct(submitted_at, event_id, score)) AS version",
        "count(*) AS n_events",
    )
    initial_snapshot = table.first_version().select("application_id", "is_new")
    updates = latest_events.join(initial_snapshot, "application_id", "left").selectExpr(
        "application_id",
        "version.event_id",
        "n_events",
        "coalesce(is_new, true) AS is_new",
        "version.score",
    )
    return table.catch_up(updates).read()


def update_weekly_performance(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Update each model's weekly accuracy, macro F1 and over- and under-prediction rates. Weeks start on Monday."""
    keys = ["run_id", "model_name", "week_start"]
    valid_df = predictions.filter(f"scored_at IS NOT NULL AND {HAS_VALID_LABELS}")
    weekly_df = valid_df.selectExpr("*", "trunc(date(scored_at), 'week') AS week_start")
    denominators = [
        f"(count_if(y_true = {c}) + count_if(y_pred = {c}))" for c in CLASSES
    ]
    f1_sum = sum_exprs(
        ratio_or_zero(f"2 * count_if(y_true = {c} AND y_pred = {c})", denominators[c])
        for c in CLASSES
    )
    metrics = aggregate(
        weekly_df,
        keys,
        "count(*) AS n_rows",
        "count_if(y_pred = y_true) / count(*) AS accuracy",
        f"{f1_sum} / {sum_exprs(f'int({count} > 0)' for count in denominators)} AS f1_macro",
        "count_if(y_pred > y_true) / count(*) AS conservative_rate",
        "count_if(y_pred < y_true) / count(*) AS aggressive_rate",
    )
    return (
        UpsertTable(metrics.sparkSession, metrics.schema.toDDL(), keys, output_dir)
        .catch_up(metrics)
        .read()
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Streams only deduplicate after the shuffle, so a salted first pass limits skew."""
    salted = events.selectExpr(
        "*", f"spark_partition_id() % {_SALTS_PER_EVENT} AS salt"
    )
    return (
        salted.dropDuplicates(["event_id", "salt"])
        .drop("salt")
        .dropDuplicates(["event_id"])
    )
