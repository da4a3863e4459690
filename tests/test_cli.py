"""The command line runs reports and days, and reports an unlanded day as an error."""

from __future__ import annotations

from shelfline.__main__ import main


def test_report_and_unlanded_day(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    assert main(["report", "top_actors", "--source", folder, "--rows", "3"]) == 0
    assert "num_rentals" in capsys.readouterr().out
    assert main(["day", "--source", folder, "--lake", f"{scratch}/lake", "--run-date", "2025-06-01"]) == 2
    assert "not landed" in capsys.readouterr().err
