"""Idempotent writers: reruns neither duplicate keys nor touch other partitions."""

from __future__ import annotations

import datetime as dt

from flowlens.session import job_dir
from flowlens.sources import append_missing, replace_partitions


def test_append_missing_is_idempotent(spark):
    path = f"{job_dir(spark, 'test_append_missing')}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    append_missing(first, path, ["k"])
    both = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    append_missing(both, path, ["k"])
    stored = append_missing(both, path, ["k"])
    assert sorted(r.k for r in stored.collect()) == [1, 2, 3]


def test_replace_partitions_leaves_other_days(spark):
    path = f"{job_dir(spark, 'test_replace_partitions')}/t"
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    replace_partitions(spark.createDataFrame([(d1, 1), (d2, 2)], "day date, v long"), path, ["day"])
    stored = replace_partitions(spark.createDataFrame([(d2, 5), (d2, 6)], "day date, v long"), path, ["day"])
    assert sorted((r.day, r.v) for r in stored.collect()) == [(d1, 1), (d2, 5), (d2, 6)]


def test_report_document_round_trip(spark, tables):
    from flowlens.plans import report as R
    from flowlens.sources import write_text_document

    row_df = R.ops_duty_report(tables.flows, tables.accounts, tables.drop_reasons, tables.regions)
    path = f"{job_dir(spark, 'test_report_document')}/report"
    write_text_document(row_df, "report", path)
    stored = spark.read.text(path, wholetext=True).first().value
    assert stored == row_df.first().report


def test_store_by_day_round_trip_and_pruning(spark, tables):
    from flowlens.operators.filters import in_window
    from flowlens.plans import hygiene as H

    path = f"{job_dir(spark, 'test_store_by_day')}/t"
    rows = H.with_day(tables.flows)
    stored = replace_partitions(H.day_file_layout(rows), path, ["day"])
    cols = rows.columns
    assert stored.select(*cols).exceptAll(rows).count() == 0 and rows.exceptAll(stored.select(*cols)).count() == 0
    one_day = H.with_day(tables.flows).filter("day = DATE'2026-03-05'")
    again = replace_partitions(H.day_file_layout(one_day), path, ["day"])
    assert again.count() == rows.count()
    windowed = in_window(spark.read.parquet(path), 1772409600, 1772496000)
    plan = windowed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert windowed.count() == in_window(tables.flows, 1772409600, 1772496000).count()


def test_export_files_source_matches_table_lines(spark, tables):
    import os
    import tempfile

    from flowlens.plans import ingest as I
    from flowlens.sources.exports import read_export_files

    # Write a few exports of the table back out as text files, one file per export.
    folder = tempfile.mkdtemp(prefix="flowlens-export-files-")
    table = tables.flow_exports.toPandas().sort_values(["export_id", "line_no"])
    for export_id, group in list(table.groupby("export_id"))[:3]:
        with open(os.path.join(folder, f"export-{export_id}.tsv"), "w", newline="") as out:
            out.write("\n".join(group["line"]) + "\n")
    read = read_export_files(spark, folder)
    got = sorted((os.path.basename(r.export_file), r.line_no, r.line) for r in read.collect())
    want = sorted((f"export-{e}.tsv", int(n), line) for e, g in list(table.groupby("export_id"))[:3]
                  for n, line in zip(g["line_no"], g["line"]))
    assert got == want
    assert I.flow_export_ingest(read.drop("export_file")).count() > 0


def test_lines_of_a_split_export_file_are_numbered_in_order(spark, tmp_path):
    from flowlens.sources.exports import read_export_files

    for name, count in (("long", 3000), ("short", 3), ("empty", 0)):
        (tmp_path / name).write_text("".join(f"{name} {i}" + "x" * (i % 50) + "\n" for i in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        read = read_export_files(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 10 and read.count() == 3003
        assert all(r.line.split("x")[0].split()[1] == str(r.line_no) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_scale_conf_sizes_partitions():
    from flowlens.session import scale_conf

    conf = scale_conf(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(10 * 1024 ** 2, 8)["spark.sql.shuffle.partitions"]) == 24


def test_views_answer_sql(spark, sf001, tables):
    from flowlens.plans import customers as C
    from flowlens.plans.views import register_views

    names = register_views(spark, sf001, ["top_customers", "failure_breakdown_all"])
    assert "flows" in names and "top_customers" in names
    via_sql = spark.sql("SELECT customer_rank, customer_stats FROM top_customers ORDER BY customer_rank").collect()
    direct = C.top_customers(tables.flows, tables.accounts).orderBy("customer_rank").collect()
    assert [tuple(r) for r in via_sql] == [(r.customer_rank, r.customer_stats) for r in direct]
    assert spark.sql("SELECT count(*) FROM failure_breakdown_all").first()[0] == 7


def test_command_line_lists_every_job(capsys):
    from flowlens import jobs
    from flowlens.__main__ import job_names, main

    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "ops_duty_report" in listed and len(listed) >= 80
    assert all(callable(getattr(jobs, n)) for n in listed)
