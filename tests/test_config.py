import json
from dataclasses import asdict

import pytest

from riskladder.cli import JOBS, main
from riskladder.config import DEFAULT_CONFIG, load_config, apply_overrides


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('models = ["forest"]\n[banding.forest]\nn_trees = 7\n')
    config = load_config(path)
    assert list(config.base_models) == ["forest"]
    assert config.banding.forest.n_trees == 7
    assert config.banding.forest.max_depth == DEFAULT_CONFIG.banding.forest.max_depth


def test_config_round_trips_through_json(tmp_path):
    (tmp_path / "all.json").write_text(json.dumps(asdict(DEFAULT_CONFIG)))
    assert load_config(tmp_path / "all.json") == DEFAULT_CONFIG


@pytest.mark.parametrize(
    "changes",
    [
        {"banding": {"method": "guess"}},
        {"preprocessing": {"scaling": "log"}},
        {"preprocessing": {"k_bset": 3}},
        {"models": ["svm"]},
        {"resampling": "more"},
        {"cost_matrix": [[0, 1], [5, 0]]},
        {"ensemble": {"method": "veto"}},
        {"split": {"test_share": 1.5}},
        {"boosted": {"max_depth": 20}},
        {"forest": {"max_depth": 31}},
        {"forest": {"max_bins": 257}},
    ],
    ids=str,
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        apply_overrides(DEFAULT_CONFIG, changes)


def test_cli_lists_all_jobs(capsys):
    main(["--list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_cli_runs_job_with_config_file(spark, tiny_dir, tmp_path):
    (tmp_path / "few.toml").write_text("[preprocessing]\nk_best = 3\n")
    main(
        [
            "select_anova_f",
            "--data",
            tiny_dir,
            "--config",
            f"{tmp_path}/few.toml",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").filter("selected").count() == 3


def test_cli_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(["missing_values", "--tune"])
    assert "takes no tune" in capsys.readouterr().err
