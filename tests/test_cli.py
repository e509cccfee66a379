"""The command-line runner lists jobs and runs one into a Parquet result."""

from __future__ import annotations

from quarry.__main__ import main


def test_list_and_run(spark, sf001, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "corpus.top_words" in listed and "links.pagerank" in listed
    assert main(["accidents.accidents_by_severity", sf001, "--show", "0", "--result", str(tmp_path / "r")]) == 0
    assert spark.read.parquet(str(tmp_path / "r")).count() >= 1
