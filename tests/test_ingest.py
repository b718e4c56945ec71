"""The export parser against a plain-Python reading of the format, on real and made-up lines."""

from __future__ import annotations

import datetime as dt

from flowlens.plans import ingest as I
from flowlens.sources import load_tables
from tests.conftest import data_dir
from tests.export_reference import HEADER, classify


def _check(spark, exports):
    got = {(r.export_id, r.line_no): r for r in I.classify_export_lines(exports).collect()}
    for row in exports.collect():
        status, reason, fields = classify(row.line)
        g = got[(row.export_id, row.line_no)]
        assert (g.status, g.reason) == (status, reason), row.line
        if status == "parsed":
            ts = g.bucket_ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if g.bucket_ts.tzinfo else g.bucket_ts
            assert (ts, g.customer_id, g.flows, g.error, g.drop_reason, g.modules, g.region_id) == fields
    return got


def test_parser_matches_reference_on_table(spark):
    for scale in ("sf0.01", "odd"):
        _check(spark, load_tables(spark, data_dir(scale)).flow_exports)


def test_parser_on_crafted_lines(spark):
    # Made-up export lines, most of them deliberately malformed.
    lines = [
        HEADER,
        HEADER + "\r",
        "   ",
        "",
        "2026-03-02 00:15:00\t7\t10\ttrue\tcfg\tproxy,tls\t1",
        "2026-03-02 00:15:00\t7\t10\t1\t\\N\t\\N\t\\N\r",
        "2026-03-02 00:15:00\t7\t10\tfalse\ta\\tb\tx\\\\ty\tz\\n",
        "2026-02-30 00:15:00\t7\t10\ttrue\tcfg\tproxy\t1",
        "2026-03-02 00:15:60\t7\t10\ttrue\tcfg\tproxy\t1",
        "2026-03-02T00:15:00\t7\t10\ttrue\tcfg\tproxy\t1",
        "2026-03-02 00:15:00\t-7\t10\ttrue\tcfg\tproxy\t1",
        "2026-03-02 00:15:00\t7\t9223372036854775808\ttrue\tcfg\tproxy\t1",
        "2026-03-02 00:15:00\t9223372036854775807\t0009\t0\tcfg\tproxy\t1",
        "2026-03-02 00:15:00\t7\t10\tyes\tcfg\tproxy\t1",
        "2026-03-02 00:15:00\t7\t10\ttrue\tcfg\tproxy",
        "2026-03-02 00:15:00\t7\t10\ttrue\tcfg\tproxy\t1\textra",
        "bad\tx\ty",
        "2026-03-02 00:15:00\t7\n\t10\ttrue\tcfg\tproxy\t1",
        "2026-03-02 00:15:00\n\t7\t10\ttrue\tcfg\tproxy\t1",
        "0000-01-01 00:00:00\t7\t10\ttrue\tcfg\tproxy\t1",
        "2026-03-02 24:00:00\t7\t10\ttrue\tcfg\tproxy\t1",
        "\x0b",
    ]
    exports = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)],
                                    "export_id long, line_no int, line string")
    got = _check(spark, exports)
    assert got[(1, 7)].modules == "x\\ty" and got[(1, 7)].drop_reason == "a\tb" and got[(1, 7)].region_id == "z\n"
    audit = I.flow_export_audit(exports).collect()[0]
    assert audit.lines == len(lines)
    assert audit.lines == audit.skipped + audit.parsed + sum(audit[f"bad_{r}"] for r in I.REASONS)
    assert audit.skipped == 5 and audit.parsed == 4
