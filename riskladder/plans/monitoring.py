"""Jobs that monitor incoming applications and predictions.

The streaming jobs process all available data and then stop. When rerun with the same ``output_dir``, they
resume from their checkpoints.
"""

from pyspark.sql import DataFrame, SparkSession

from riskladder.operators.drift import compute_psi
from riskladder.operators.scoring import RuleScorer
from riskladder.sources.storage import resolve_output_dir
from riskladder.sources.tables import read_table, stream_table
from riskladder.streaming import monitors

FILES_PER_BATCH = 10_000


def stream_band_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Assign application events to risk bands using fixed thresholds and update the daily band shares."""
    feed = stream_table(spark, data_dir, "application_feed", files_per_batch)
    job_dir = resolve_output_dir(spark, output_dir, "stream_band_shares")
    return monitors.update_daily_band_shares(
        read_table(spark, data_dir, "applications"), feed, job_dir
    )


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest risk score per application as new and amended applications arrive."""
    feed = stream_table(spark, data_dir, "application_feed", files_per_batch)
    job_dir = resolve_output_dir(spark, output_dir, "stream_latest_scores")
    return monitors.upsert_latest_scores(
        read_table(spark, data_dir, "applications"), feed, job_dir
    )


def stream_model_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each model's weekly accuracy and over- and under-prediction rates as predictions arrive."""
    predictions = stream_table(spark, data_dir, "predictions", files_per_batch)
    return monitors.update_weekly_performance(
        predictions, resolve_output_dir(spark, output_dir, "stream_model_performance")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of incoming risk scores against the stored baseline."""
    applications = read_table(spark, data_dir, "applications")
    scorer = RuleScorer.fit(applications)
    timestamped_events = read_table(spark, data_dir, "application_feed").filter(
        "submitted_at IS NOT NULL"
    )
    scored_events = scorer.scored(
        timestamped_events,
        "event_id",
        "trunc(date(submitted_at), 'month') AS month_start",
    )
    return compute_psi(
        scorer.scored(applications),
        scored_events.dropDuplicates(["event_id"]),
        ["month_start"],
    )
