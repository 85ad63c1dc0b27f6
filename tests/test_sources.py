from types import SimpleNamespace

import pytest

from riskladder.functions.frames import create_local_df
from riskladder.plans.loading import load_and_validate
from riskladder.session import temporary_settings
from riskladder.sources import raw_export, storage
from riskladder.sources.csv_files import MULTI_LINE_SETTING, read_csv, write_csv
from riskladder.sources.result_documents import read_metrics
from riskladder.sources.tables import read_table
from tests.helpers import assert_same_table


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first != second and first.startswith(storage.ensure_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_are_reverted_on_exit(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.riskladder.other": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.riskladder.other", None) is None


def test_tables_can_be_loaded_from_csv(spark, tiny_dir, tmp_path):
    for name in ("applications", "outcomes"):
        write_csv(read_table(spark, tiny_dir, name), f"{tmp_path}/{name}.csv")
    assert_same_table(
        load_and_validate(spark, tmp_path).toArrow(),
        load_and_validate(spark, tiny_dir).toArrow(),
    )


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    write_csv(spark.range(20_000, numPartitions=1), f"{tmp_path}/large")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        large_df = read_csv(spark, f"{tmp_path}/large", "id bigint")
        assert (
            large_df.rdd.getNumPartitions() > 3
            and large_df.distinct().count() == 20_000
        )

    write_csv(
        create_local_df(spark, [(1, "two\nlines")], "id int, note string"),
        f"{tmp_path}/notes",
    )
    with temporary_settings(spark, {MULTI_LINE_SETTING: "true"}):
        assert read_csv(
            spark, f"{tmp_path}/notes", "id int, note string"
        ).collect() == [(1, "two\nlines")]


def test_read_metrics_requires_exactly_one_json_object(spark):
    # All but the first two documents are intentionally invalid.
    suffixes = [
        "",
        " \n",
        '], "x": [',
        "]",
        ', {"end_mark": "0"}]',
        ", {}",
        ",",
        " x",
        "}",
    ]
    documents = [
        f'{{"accuracy": 0.9, "end_mark": [1]}}{suffix}' for suffix in suffixes
    ] + ["null", "[]", "1", "", None]
    metrics = read_metrics(
        create_local_df(spark, zip(documents), "results_json string"), ["accuracy"]
    ).collect()
    assert [row.is_readable for row in metrics] == [True] * 2 + [False] * (
        len(documents) - 2
    )
    assert metrics[0].accuracy == 0.9


def test_validation_counts_stored_columns_and_fails_only_on_errors(spark, tmp_path):
    applications_df = spark.range(3).selectExpr(
        "id AS application_id", "'A11' AS purpose"
    )
    applications_df.write.parquet(f"{tmp_path}/applications.parquet")
    spark.range(3).selectExpr("id AS application_id", "1 AS outcome").write.parquet(
        f"{tmp_path}/outcomes.parquet"
    )
    checks = load_and_validate(spark, tmp_path).collect()
    assert {row.check_name: row.observed for row in checks if not row.passed} == {
        "feature_count": 1,
        "row_count": 3,
    }
    assert all(row.data_valid for row in checks)


def test_ingest_output_round_trips_parsed_values(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    raw_export.ingest(lines_df, str(tmp_path))
    parsed_df = raw_export.parse_lines(lines_df)
    for name, columns in raw_export.CSV_OUTPUT_SCHEMAS.items():
        accepted_df = raw_export.read_accepted(spark, str(tmp_path), name)
        assert_same_table(
            accepted_df.toArrow(),
            parsed_df.filter("status = 'ok'").select(*columns).toArrow(),
        )
    rejected_df = parsed_df.filter("status != 'ok'").select(
        *raw_export.QUARANTINE_COLUMNS
    )
    assert_same_table(
        raw_export.read_quarantine(spark, str(tmp_path)).toArrow(),
        rejected_df.toArrow(),
    )
    assert (
        storage.read_json(spark, f"{tmp_path}/metadata.json")["columns"]["features"][
            "age_years"
        ]
        == "bigint"
    )


def test_ingest_reuses_complete_output_and_rebuilds_incomplete_output(
    spark, awkward_dir, tmp_path
):
    def ingest_and_count(n_lines, **options):
        lines_df = read_table(spark, awkward_dir, "export_lines").filter(
            f"line_id < {n_lines}"
        )
        return raw_export.ingest(lines_df, str(tmp_path), **options).count()

    assert ingest_and_count(20) == 20
    assert ingest_and_count(21) == 20
    assert ingest_and_count(22, refresh=True) == 22
    (tmp_path / "outcomes" / "_SUCCESS").unlink()
    assert ingest_and_count(23) == 23
    storage.write_json(spark, f"{tmp_path}/metadata.json", {"complete": False})
    assert ingest_and_count(24) == 24


def test_export_files_are_parsed_line_by_line(spark, tmp_path):
    # Synthetic export file.
    (tmp_path / "one.csv").write_bytes(
        b"Attribute1,x\r\n" + b"1," * 20 + b"2\r\n\nshort"
    )
    parsed = (
        raw_export.parse_lines(raw_export.read_export_files(spark, str(tmp_path)))
        .orderBy("line_id")
        .collect()
    )
    assert [row.status for row in parsed] == ["header", "ok", "blank", "bad_width"]
    assert {row.file_name for row in parsed} == {"one.csv"}
