"""Refresh tests using synthetic event logs."""

import os

import pytest
from runprism.sources.refresh import refresh_from_folder
from tests.builders import app_start, rows
from tests.log_files import write_files, text_of, make_zip


def test_refresh_interrupted_after_load_does_not_lose_or_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    folder = write_files(
        tmp_path / "zips",
        {"a.zip": make_zip({"log": text_of(app_start("a"))}), "page.zip": b"<html>"},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("runprism.sources.refresh.write_arranged", raise_interrupted)
        refresh_from_folder(spark, folder, f"{tmp_path}/out", archives=True)
    report_df = refresh_from_folder(spark, folder, f"{tmp_path}/out", archives=True)
    assert rows(report_df, "origin", "change", "event_count") == [
        ("a.zip", "NEW", 1),
        ("page.zip", "NEW", 0),
    ]
