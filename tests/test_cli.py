"""End-to-end CLI tests, from loading landed feeds to publishing reports."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_company, write_rows, get_sample_dir, collect_tuples
from tickloom.cli import main
from tickloom.jobs import discover_jobs
from tickloom.sources.tables import TableSpec, read_table
from tickloom.sources.warehouse import CASHFLOW, COMPANIES, PRICES


def test_jobs_lists_every_job_with_summary(capsys):
    main(["jobs"])
    job_summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_summaries.keys() == discover_jobs().keys()


def test_report_fails_on_missing_warehouse(spark, output_dir):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["report", "--warehouse", output_dir])


def test_load_quarters_preserves_decimal_precision(
    spark, data_dir, output_dir, tmp_path
):
    write_rows(data_dir, COMPANIES, [make_company(1, "aaa")])
    write_rows(data_dir, CASHFLOW, [])
    csv_path = tmp_path / "quarters.csv"
    csv_path.write_text(
        "Line,Stock Symbol,Fiscal Date,Net Income\n"
        "10,AAA,31.03.2024,12345678901234567.89\n"
        "9,AAA,2024-03-31,1\n"
    )
    options = ["--order-by", "Line", "--date-format", "dd.MM.yyyy", "--seed", data_dir]

    main(["load-quarters", str(csv_path), "--warehouse", output_dir, *options])

    loaded_rows = collect_tuples(
        read_table(spark, output_dir, CASHFLOW), "fiscal_date", "net_income"
    )
    assert loaded_rows == [(date(2024, 3, 31), Decimal("12345678901234567.89"))]


def test_load_refresh_report_and_query_end_to_end(spark, output_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", output_dir]
    result_path = str(tmp_path / "result")

    main(
        [
            "load",
            "--landing",
            get_sample_dir("sf0.001"),
            "--run-time",
            "2024-03-16",
            *warehouse_args,
        ]
    )
    main(["refresh", *warehouse_args])
    main(["refresh", "--since", "2024-03-16", *warehouse_args])
    main(["report", *warehouse_args])
    main(["superseded", *warehouse_args])
    main(["run", "daily_bars", "--data", output_dir, "--result", result_path])

    bar_count = read_table(spark, output_dir, PRICES).count()
    assert bar_count > 0
    assert (
        read_table(spark, output_dir, TableSpec("report_moving_average")).count()
        == bar_count
    )
    assert spark.read.parquet(result_path).groupBy().sum("bars").first()[0] == bar_count
    assert "mv_price_intraday_stats/snapshot-00000001" in capsys.readouterr().out
