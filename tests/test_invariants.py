"""Relations that must hold between the breakdown jobs whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.plans import breakdown as B
from flowlens.plans import customers as C


def _pooled(df):
    return {r.metric_order: (r.flows_count, r.total_flows) for r in df.collect()}


def test_metric_relations(tables):
    wide = B.customer_cause_sums(tables.flows, tables.drop_reasons, tables.regions).collect()
    for r in wide:
        assert r.m4 <= r.m3
        for m in ("m1", "m2", "m3", "m5", "m6", "m7"):
            assert 0 <= r[m] <= r.total_flows
        assert r.raw_failed_flows <= r.raw_total_flows


def test_per_customer_sums_add_up_to_pooled(tables):
    per = B.metric_breakdown_by_customer(tables.flows, tables.drop_reasons, tables.regions)
    summed = {r.metric_order: (r.c, r.t) for r in
              per.groupBy("metric_order").agg(F.sum("flows_count").alias("c"), F.sum("total_flows").alias("t")).collect()}
    assert summed == _pooled(B.failure_breakdown_all(tables.flows, tables.drop_reasons, tables.regions))


def test_top_customer_breakdown_equals_single_customer_breakdowns(tables):
    top = B.top_customer_breakdown(tables.flows, tables.accounts, tables.drop_reasons, tables.regions).collect()
    for cid in {r.customer_id for r in top}:
        alone = _pooled(B.failure_breakdown_customers(tables.flows, tables.drop_reasons, tables.regions, [cid]))
        mine = {r.metric_order: (r.flows_count, r.total_flows) for r in top if r.customer_id == cid}
        assert mine == alone


def test_customer_lists(tables):
    f, d, r = tables.flows, tables.drop_reasons, tables.regions
    empty = B.failure_breakdown_customers(f, d, r, [])
    assert [(x.flows_count, x.total_flows, x.percentage) for x in empty.collect()] == [(0, 0, 0.0)] * 7
    assert _pooled(B.failure_breakdown_customers(f, d, r, [900001, 900001, 42])) == \
        _pooled(B.failure_breakdown_customers(f, d, r, [42, 900001]))
    a = _pooled(B.failure_breakdown_customers(f, d, r, [900001]))
    b = _pooled(B.failure_breakdown_customers(f, d, r, [900038, 42]))
    both = _pooled(B.failure_breakdown_customers(f, d, r, [900001, 900038, 42]))
    assert both == {k: (a[k][0] + b[k][0], a[k][1] + b[k][1]) for k in a}


def test_results_do_not_depend_on_partitioning(tables):
    shuffled = tables.flows.repartition(13, "region_id")
    assert _pooled(B.failure_breakdown_all(shuffled, tables.drop_reasons, tables.regions)) == \
        _pooled(B.failure_breakdown_all(tables.flows, tables.drop_reasons, tables.regions))
    assert C.top_customers(shuffled, tables.accounts).collect() == C.top_customers(tables.flows, tables.accounts).collect()


def test_failure_rates_contain_top_customers(tables):
    rates = C.customer_failure_rates(tables.flows, tables.accounts)
    first = rates.orderBy(F.desc("total_flows"), "customer_id", "name").limit(5).collect()
    top = C.top_customers(tables.flows, tables.accounts).orderBy("customer_rank").collect()
    assert [(r.customer_id, r.name, r.customer_stats) for r in first] == \
        [(r.customer_id, r.name, r.customer_stats) for r in top]


def test_caller_rules_from_tuples(tables):
    from flowlens.operators.rules import rules_from_tuples

    # (metric_order, label, column, pattern, empty_reason_only); labels are made up for the test.
    rules = rules_from_tuples([
        (1, "No reason", "drop_reason", "", True),
        (2, "No reason via TLS", "modules", "TLS", True),
        (3, "Config codes", "drop_reason", "CFG_", False),
        (4, "Timeouts", "category", "timeout", False),
    ])
    got = {r.metric_order: r.flows_count for r in
           B.custom_rule_breakdown(tables.flows, tables.drop_reasons, tables.regions, rules).collect()}
    default = _pooled(B.failure_breakdown_all(tables.flows, tables.drop_reasons, tables.regions))
    assert got[1] == default[3][0] and got[2] == default[4][0]
    assert got[3] > 0 and got[4] > 0
    import pytest
    with pytest.raises(ValueError):
        rules_from_tuples([(1, "a", "category", "x", False), (1, "b", "category", "y", False)])
