"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted_rows
from tillhouse.cli import build_parser, main
from tillhouse.jobs import get_file_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_file_jobs())


def test_options_are_parsed_using_parameter_types():
    argv = ["slice_sales", "tables", "--year", "2018", "--store", "none"]
    options = build_parser().parse_args(argv)
    assert (options.year, options.store, options.supplier) == (2018, None, "DJI")


def test_prints_result(spark, shop_dir, capsys):
    main(["preview_enriched", shop_dir, "--rows", "2"])
    assert capsys.readouterr().out.count("Customer A") == 2


def test_saves_streaming_result(spark, shop_dir, out, tmp_path):
    save_path = str(tmp_path / "saved")
    options = ["--output-dir", out, "--files-per-chunk", "5", "--save", save_path]
    main(["stream_enrich", shop_dir, *options])
    assert len(collect_sorted_rows(spark.read.parquet(save_path))) == 8
