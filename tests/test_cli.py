"""Tests for the command-line interface."""

import pytest

from scopecast import cli
from scopecast.features.saved import load_features
from scopecast.sources.versions import VersionedTable


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == cli.find_jobs().keys()
        >= {"emissions_end_to_end", "stream_refit_model"}
    )
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_saves_and_prints_result(spark, awkward, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    cli.main(["run", "check_data_rules", awkward.folder, "--output", str(tmp_path)])
    assert "repeated_id" in capsys.readouterr().out
    assert (
        VersionedTable(spark, f"{tmp_path}/results/check_data_rules").read().count()
        == 16
    )
    assert (
        VersionedTable(spark, f"{tmp_path}/offenders")
        .read()
        .filter("rule_name = 'repeated_id'")
        .count()
        == 2
    )


def test_run_passes_options_to_job(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    options = ["--option", "n_folds=3", "--option", "threshold=1e6"]
    cli.main(
        [
            "run",
            "validate_baseline_model",
            awkward.folder,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert VersionedTable(spark, f"{tmp_path}/fold_scores").read().count() == 6
    assert load_features(spark, f"{tmp_path}/features").holdout.columns == [
        "revenue",
        "entity_id",
    ]


@pytest.mark.parametrize(
    "arguments", [["guess", "in"], ["balanced_folds", "in", "--option", "colour=red"]]
)
def test_run_rejects_unknown_jobs_and_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
