"""The monitors give the batch answer under any order and batching of arrival, and survive a stop."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskladder.plans import monitoring, monitoring_sql
from riskladder.streaming import monitors, upserts
from tests.helpers import assert_same_table, run_sql, write_rows

MONITORS = [
    (
        monitoring.stream_band_shares,
        "application_feed",
        monitoring_sql.DAILY_BAND_SHARES,
    ),
    (monitoring.stream_latest_scores, "application_feed", monitoring_sql.LATEST_SCORES),
    (
        monitoring.stream_model_performance,
        "predictions",
        monitoring_sql.WEEKLY_PERFORMANCE,
    ),
]
N_BATCHES = 4


@pytest.mark.parametrize(
    "job, source, sql", MONITORS, ids=[job.__name__ for job, _, _ in MONITORS]
)
def test_a_monitor_resumes_without_losing_or_repeating_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job, source, sql
):
    data = tmp_path / "data"
    output = tmp_path / "output"
    (data / f"{source}.parquet").mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/applications.parquet", data)
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()

    def deliver(*numbers):
        for number in numbers:
            write_rows(
                data / f"{source}.parquet" / f"part-{number}.parquet",
                source,
                rows[number::N_BATCHES],
            )

    def catch_up():
        return job(spark, data, output, files_per_batch=1).toArrow()

    deliver(3)
    assert_same_table(catch_up(), run_sql(sql, data))

    write_table = upserts.write_table

    def write_and_fail(batch, path):
        write_table(batch, path)
        raise RuntimeError("stopped between writing a batch and committing it")

    deliver(0, 2, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(upserts, "write_table", write_and_fail)
        catch_up()

    # Ranges, cuts and stored scores were frozen at the start, so the stored applications aren't read again.
    write_rows(data / "applications.parquet", "applications", [])
    assert_same_table(catch_up(), run_sql(sql, awkward_dir))
    assert_same_table(catch_up(), run_sql(sql, awkward_dir))

    table = f"read_parquet('{output}/{job.__name__}/table/*/*.parquet', hive_types = {{batch_no: BIGINT}})"
    if job is monitoring.stream_latest_scores:
        newest = (
            "row_number() OVER (PARTITION BY application_id ORDER BY batch_no DESC) = 1"
        )
        on_disk = run_sql(
            f"SELECT * EXCLUDE batch_no FROM {table} QUALIFY {newest}", awkward_dir
        )
        assert_same_table(on_disk, run_sql(sql, awkward_dir))
        assert_same_table(
            monitors.get_score_table(spark, f"{output}/{job.__name__}")
            .read()
            .toArrow(),
            on_disk,
        )


def test_a_snapshot_survives_being_repeated_and_makes_earlier_batches_needless(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{awkward_dir}/predictions.parquet").to_pylist()
    for part in range(3):
        own = [row for row in rows if row["run_id"] % 3 == part]
        write_rows(
            tmp_path / "predictions.parquet" / f"part-{part}.parquet",
            "predictions",
            own,
        )
    write_json = upserts.write_json

    def note_and_fail(*arguments):
        write_json(*arguments)
        raise RuntimeError("stopped between noting a snapshot and committing its batch")

    monkeypatch.setattr(upserts, "BATCHES_PER_SNAPSHOT", 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(upserts, "write_json", note_and_fail)
        monitoring.stream_model_performance(
            spark, tmp_path, tmp_path, files_per_batch=1
        )
    shutil.rmtree(tmp_path / "stream_model_performance" / "table" / "batch_no=0")
    resumed = monitoring.stream_model_performance(
        spark, tmp_path, tmp_path, files_per_batch=1
    )
    assert_same_table(
        resumed.toArrow(), run_sql(monitoring_sql.WEEKLY_PERFORMANCE, awkward_dir)
    )


def test_a_monitor_can_start_before_anything_has_arrived(spark, tmp_path):
    (tmp_path / "predictions.parquet").mkdir()
    assert monitoring.stream_model_performance(spark, tmp_path).isEmpty()
