"""Plan checks over every job: no Python evaluation, no cartesian or nested-loop
join, and no single-partition step except the final merge of a global
aggregate and the ranking of an already limited top-k table."""

import os

import pytest

from outagelink import jobs
from outagelink.__main__ import available

# Global totals: the final aggregation merges one partial row per partition.
GLOBAL_AGGREGATES = {"run_summary", "run_entry_rebuild", "run_entry_refresh"}
# Ranks the twenty rows left after the top-k limit.
RANKED_TOP_K = {"top_status_messages"}
# Sequences in time: windows over one premise's polls and over one city's days.
SEQUENCES = {"premise_status_history", "incident_by_city_and_day"}
NEVER = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = sorted(n for n, f in available().items() if f.__module__ == jobs.__name__)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for bad in NEVER:
        assert bad not in plan, (name, bad)
    if name not in GLOBAL_AGGREGATES:
        assert "SinglePartition" not in plan, name
    if name not in RANKED_TOP_K | SEQUENCES:
        assert "Window [" not in plan or "WindowGroupLimit" in plan, name


def test_discovery_plan_before_numbering(spark, data_dir):
    """The joins and parsing that feed account numbering, as planned when they are not broadcast."""
    from outagelink.operators.seeds import build_seeds
    from outagelink.plans.discovery import city_matches, with_status_text
    from outagelink.session import run_timestamp
    from outagelink.sources.tables import read_table

    folder = os.path.join(data_dir, "sf0.001")
    seeds = build_seeds(read_table(spark, folder, "addresses"), run_timestamp(spark))
    rows = with_status_text(city_matches(seeds, read_table(spark, folder, "premise_responses")),
                            read_table(spark, folder, "status_responses"))
    plan = _plan(rows)
    for bad in NEVER + ("SinglePartition",):
        assert bad not in plan, bad
    rows.collect()
    final = _plan(rows).split("== Initial Plan ==")[0]
    # Each reply table is parsed once.
    assert final.count("parseJson") == 2


def test_scan_prunes_columns(spark, data_dir):
    df = jobs.city_counts_accounts(spark, os.path.join(data_dir, "sf0.001"))
    assert "ReadSchema: struct<city:string>" in df._jdf.queryExecution().executedPlan().toString() or \
        "struct<city:string>" in df._jdf.queryExecution().toString()
