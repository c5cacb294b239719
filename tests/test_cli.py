import os

import pytest

from outagelink import jobs
from outagelink.__main__ import available, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "discover_accounts" in out and "stream_latest_status" in out
    assert len(available()) >= 60


@pytest.fixture(autouse=True)
def own_clock(spark):
    yield
    spark.conf.unset("outagelink.run_ts")


def test_runs_a_report(spark, data_dir, capsys):
    assert main(["run_summary", os.path.join(data_dir, "sf0.001")]) == 0
    assert "records" in capsys.readouterr().out


def test_choices_reach_the_job(spark, data_dir, scratch_dir):
    tables, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch_dir, "out")
    city = jobs.order_cities_by_size(spark, tables).first()["city"]
    assert main(["premise_requests", tables, "--city", city, "--url", "https://search.test/?q=", "--output", out]) == 0
    asked = [r["url"] for r in spark.read.parquet(out).collect()]
    assert 0 < len(asked) < jobs.premise_requests(spark, tables).count()
    assert all(url.startswith("https://search.test/?q=") for url in asked)
    with pytest.raises(SystemExit):
        main(["run_summary", tables, "--city", city])
