"""Tests for the CLI, rules file parsing and shared storage configuration."""

import inspect
import os
from types import SimpleNamespace

import pytest

from shelfwise import Rules, cli
from shelfwise.jobs import discover_jobs
from shelfwise.session import materialize, resolve_output_folder, get_shared_folder
from tests.support.rows import catalogue, line, record
from tests.support.tables import collect_sorted_rows, write_inputs


def test_list_prints_every_job_with_its_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: inspect.getdoc(job).split("\n")[0]
        for name, job in discover_jobs().items()
    }


def test_run_passes_paths_date_and_rules_to_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    sales = [line("24-1", "2024-01-05", 4)]
    data_dir = write_inputs(
        tmp_path, item_records=catalogue(record("24-1")), invoice_recent=sales
    )
    (tmp_path / "rules.toml").write_text('family_prefix = "24-"\ncover_months = 2\n')
    options = {
        "data": data_dir,
        "out": f"{tmp_path}/out",
        "rules": f"{tmp_path}/rules.toml",
    }
    flags = [f"--{name}={value}" for name, value in options.items()]

    cli.main(
        ["run", "replenishment_plan", "--run-date=2025-01-02", "--format=json", *flags]
    )

    plan_df = spark.read.json(f"{tmp_path}/out/results/replenishment_plan")
    reorder_df = plan_df.filter("label = 'reorder_qty'").select(
        "run_stamp", "item", "amount"
    )
    assert collect_sorted_rows(reorder_df) == [("02012025", "24-1", 8)]
    assert (tmp_path / "out/snapshots/run_date=2025-01-02").is_dir()


@pytest.mark.parametrize("settings", [{"cover": 3}, {"unlisted_prefixes": "23-X"}])
def test_rules_reject_unknown_keys_and_invalid_types(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Rules.from_mapping(settings)


def test_checkpoints_and_default_outputs_use_configured_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert os.path.dirname(resolve_output_folder(spark, None)) == checkpoint_dir


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
