"""The commands, run in the test's own session."""

import json

from perpwatch import cli
from tests.compare import tables_dir


def run(capsys, *args):
    cli.main(list(args))
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_replay_in_slices_with_a_rule_file(spark, capsys, tmp_path):
    # A made-up rule file.
    rules = tmp_path / "rules.yaml"
    rules.write_text("defaults: {cooloff_minutes: 30}\nrules:\n  - {id: thin, metric: depth_10bps_bid, op: '<', threshold: 5}\n")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    common = ["replay", "--tables", tables_dir("sf0.001"), "--rules", str(rules)]
    total = run(capsys, *common, "--out", whole)["events_appended"]
    middle = "2026-03-02 08:00:00"
    first = run(capsys, *common, "--out", parts, "--end", middle)["events_appended"]
    second = run(capsys, *common, "--out", parts, "--start", middle, "--log", parts)["events_appended"]
    assert total == first + second and first and second


def test_features_and_pass(spark, capsys, tmp_path):
    out = run(capsys, "features", "--tables", tables_dir("sf0.001"), "--out", str(tmp_path / "f"))
    assert out["feature_rows"] > 0
    out = run(capsys, "evaluate", "--tables", tables_dir("sf0.1"), "--log", str(tmp_path / "log"), "--as-of", "2026-03-02 12:00:30")
    assert int(out["events_fired"]) > 0
