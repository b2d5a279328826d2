"""The configured study job: every stage runs once, a second run reuses them all."""

import json
import os
import tempfile

from placepulse.plans import panel, runner
from placepulse.plans.runner import STAGE_ORDER, StudyConfig, run_study, stage_output


def test_second_run_reuses_every_stage(spark, small):
    cfg = StudyConfig(input_dir=small, output_dir=tempfile.mkdtemp(prefix="study-"))
    first = {r.stage: r for r in run_study(spark, cfg).collect()}
    assert list(first) == STAGE_ORDER
    assert {r.status for r in first.values()} == {"ran"}
    second = {r.stage: r for r in run_study(spark, cfg).collect()}
    assert {r.status for r in second.values()} == {"reused"}
    assert {k: r.rows for k, r in first.items()} == {k: r.rows for k, r in second.items()}
    # The stored correlation equals the one-shot job, and partition columns keep their types.
    a = stage_output(spark, cfg, "correlation")
    b = panel.sentiment_health_correlation(spark, small)
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert dict(stage_output(spark, cfg, "placed").dtypes)["STATEFP20"] == "string"


def test_stopped_stage_runs_again(spark, small):
    cfg = StudyConfig(input_dir=small, output_dir=tempfile.mkdtemp(prefix="study-"),
                      stages=["archive_coverage", "merged"])
    run_study(spark, cfg)
    # A stage whose completion mark is missing (stopped before the end) is run again.
    os.remove(os.path.join(cfg.output_dir, "merged", "_schema.json"))
    report = {r.stage: r.status for r in run_study(spark, cfg).collect()}
    assert report == {"archive_coverage": "reused", "merged": "ran"}


def test_stages_count_rows_as_they_write(spark, small, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(runner._Run, "read", lambda run, stage: read.append(stage))
    cfg = StudyConfig(input_dir=small, output_dir=str(tmp_path / "out"), stages=["archive_coverage", "merged"])
    report = {r.stage: r for r in run_study(spark, cfg).collect()}
    assert read == []
    assert report["merged"].rows == spark.read.parquet(report["merged"].path).count() > 0


def test_config_round_trip(tmp_path):
    cfg = StudyConfig(input_dir="in", output_dir="out", min_posts=5, correlation_years=[2020])
    path = tmp_path / "study.json"
    path.write_text(cfg.to_json())
    assert StudyConfig.from_json(str(path)) == cfg
    assert json.loads(cfg.to_json())["stages"] == STAGE_ORDER
