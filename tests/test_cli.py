"""End-to-end CLI tests in which each job reads the output of upstream jobs."""

import pytest

from closebook.cli import main
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, values


def run(command):
    return main(command.split())


def test_streaming_pipeline_from_price_files_to_metrics(spark, tmp_path):
    channel_arg = f"--channel {tmp_path}/messages"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    for date, price in (("2025-06-25", 100), ("2025-06-26", 110), ("2025-06-27", 99)):
        price_file = tmp_path / f"{date}.csv"
        price_file.write_text(
            f"ticker,timestamp,price,daily_return\nGC=F,{date},{price},0.9\n"
        )
        assert (
            run(f"publish-ticks --files {price_file} {channel_arg} --starter-catalog")
            == 0
        )

    assert run(f"refresh-on-quiet {channel_arg} {warehouse_arg} --starter-catalog") == 0
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert set(values(warehouse.prices("commodity").read(), "name")) == {"Gold"}
    assert values(warehouse.stored_metrics().orderBy("timestamp"), "trend") == [
        "flat",
        "up",
        "down",
    ]

    assert run(f"consume {channel_arg} --ticks {tmp_path}/ticks") == 0
    assert run(f"tick-models --ticks {tmp_path}/ticks") == 0
    metrics = spark.read.parquet(f"{tmp_path}/ticks/tick_metrics")
    assert_rows_equal(metrics.select("ticker", "daily_return"), [("GC=F", -0.1)])

    view_jobs = [
        "quiet-periods",
        "unique-ticks",
        "latest-prices",
        "daily-bars",
        f"alerts {warehouse_arg}",
    ]
    for job in view_jobs:
        assert run(f"{job} {channel_arg} --out {tmp_path}/views") == 0
    assert run(f"archive --ticks {tmp_path}/ticks --out {tmp_path}/views") == 0
    expected_counts = {
        "unique_ticks": 3,
        "latest_prices": 1,
        "daily_bars": 3,
        "tick_archive": 3,
    }

    def read_view(name):
        return Table.at(spark, f"{tmp_path}/views/{name}").read()

    assert {
        name: read_view(name).count() for name in expected_counts
    } == expected_counts
    assert sum(values(read_view("quiet_periods"), "n_messages")) == 3
    assert spark.read.parquet(f"{tmp_path}/views/return_alerts").count() == 3


def test_pipeline_from_landed_quotes_to_report(spark, awkward_dir, tmp_path, caplog):
    data_arg = f"--data {awkward_dir}"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    row_counts = []
    load_job = "load --as-of 2025-06-27"
    for job in (
        "import-tables",
        load_job,
        f"{load_job} --backfill",
        "revise",
        "stream-quotes",
    ):
        assert run(f"{job} {data_arg} {warehouse_arg}") == 0
        row_counts.append(warehouse.stored_prices().count())
    assert (
        0
        < row_counts[0]
        < row_counts[1]
        < row_counts[2]
        < row_counts[3]
        == row_counts[4]
    )

    assert run(f"compact {warehouse_arg} --as-of 2025-06-27") == 0
    assert warehouse.stored_prices().count() == row_counts[-1]
    assert run(f"refresh {warehouse_arg}") == 1
    assert "stg_index_returns: accepted_range on daily_return has" in caplog.text

    for job in ("restate", "versions"):
        assert run(f"{job} {data_arg} {warehouse_arg}") == 0
    for job in ("export", "grid"):
        assert run(f"{job} {warehouse_arg} --exports {tmp_path}/csv") == 0
    assert (
        run(f"report {data_arg} --exports {tmp_path}/csv --out {tmp_path}/report") == 0
    )
    assert run(f"matrix {data_arg} --out {tmp_path}/report") == 0
    for name in ("scorecard", "returns_matrix", "returns_matrix_labels"):
        assert not spark.read.parquet(f"{tmp_path}/report/{name}").isEmpty()


def test_refresh_raises_for_nonexistent_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(f"refresh --warehouse {tmp_path}/mistyped")


def test_job_exits_when_required_path_argument_is_missing(capsys):
    with pytest.raises(SystemExit):
        run("refresh")
    assert "--warehouse" in capsys.readouterr().err
