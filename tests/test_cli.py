"""The command-line entry point runs a job and writes its result."""

from salesmart.__main__ import JOBS, main
from salesmart.plans import reports
from tests.helpers import assert_same_rows


def test_cli_writes_a_report(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    assert main(["kpi_dashboard", data_dir, "--out", f"{scratch}/kpi"]) == 0
    got = spark.read.parquet(f"{scratch}/kpi").collect()
    assert_same_rows(got, reports.kpi_dashboard(spark, data_dir).collect())


def test_cli_knows_every_job():
    assert len(JOBS) == 76 and all(callable(f) for f in JOBS.values())
