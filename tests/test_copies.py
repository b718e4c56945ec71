"""Jobs that look for copies move each flow row once; hotspots leave out what can't be one before combining."""

from __future__ import annotations

import datetime as dt

import pytest

from flowlens import schemas
from flowlens.plans import hotspots as Ho
from flowlens.plans import hygiene as H
from flowlens.streaming import jobs as S

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def moves(df) -> list[str]:
    """The steps of the plan that read, group or shuffle by value, last one first."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [word for line in plan for word in ("HashAggregate", "SortAggregate", "Exchange hashpartitioning", "FileScan") if word in line]


def test_quality_profile_groups_rows_after_their_shuffle(tables):
    steps = moves(H.flows_quality_profile(tables.flows, tables.drop_reasons, tables.regions))
    flows = steps.index("FileScan")
    assert steps[flows - 1] == "Exchange hashpartitioning" and steps[:flows].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [H.flows_duplicate_groups, H.flows_deduplicated])
def test_rows_are_grouped_only_after_their_one_shuffle(tables, job):
    steps = moves(job(tables.flows))
    assert steps.count("Exchange hashpartitioning") == 1
    assert steps[-2:] == ["Exchange hashpartitioning", "FileScan"]


def test_rare_customers_and_regions_are_left_out(spark):
    rows = [(MONDAY, c, 1000 if c < 2 else 1, c != 1, None, None, "7" if c < 2 else f"r{c}", MONDAY) for c in range(50)]
    kept = Ho.without_rare(spark.createDataFrame(rows, schemas.FLOWS), 1048, 10)
    assert kept.count() == 50
    assert {(r.customer_id, r.region_id) for r in kept.collect()} == {(0, "7"), (None, "7"), (None, None)}


def test_arriving_rows_are_shuffled_once(spark, sf001, tmp_path, monkeypatch):
    plans, write = [], S.replace_partitions
    monkeypatch.setattr(S, "replace_partitions", lambda df, *a: plans.append(moves(df)) or write(df, *a))
    stream = S.flow_stream(spark, S.single_file_glob(f"{sf001}/flows.parquet"))
    S.flows_dedup(stream, str(tmp_path))
    assert [p.count("Exchange hashpartitioning") for p in plans] == [1]
