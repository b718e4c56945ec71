"""Parsing tab-separated flow exports into typed flow rows.

Each export line is checked against the seven-field flow layout with column
expressions only (split, regular expressions, ``try_make_timestamp``), so the
parser runs inside Spark's generated code and every line is handled by the
task that reads it. A line is skipped (blank or a header), parsed, or
quarantined with the first check it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from flowlens.functions import time as T
from flowlens.schemas import EXPORT_FIELDS, FLOWS

HEADER_LINE = "\t".join(EXPORT_FIELDS)
NULL_MARK = "\\N"
LONG_MAX_DIGITS = "9223372036854775807"
# Quarantine reasons, in the order the checks run.
REASONS = ("field_count", "bucket_ts", "customer_id", "flows", "error")
PARSED_COLUMNS = ["export_id", "line_no", "bucket_ts", "customer_id", "flows", "error", "drop_reason", "modules",
                  "region_id"]


def _fits_long(digits: Column) -> Column:
    """True when an all-digit text is at most the largest BIGINT."""
    stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    return (F.length(stripped) < 19) | ((F.length(stripped) == 19) & (stripped <= F.lit(LONG_MAX_DIGITS)))


def _count_ok(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False)) & _fits_long(text)


def _timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; NULL unless it names a real date and time."""
    shape = F.coalesce(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.lit(False))

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    seconds = part(18, 2)
    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds,
                              F.lit("UTC"))
    return F.when(shape & (seconds < 60) & (part(1, 4) >= 1), ts)


def _unescape(text: Column) -> Column:
    """``\\N`` is NULL; otherwise ``\\t``, ``\\n`` and ``\\\\`` become tab, line feed and backslash."""
    pieces = F.split(text, r"\\\\", -1)
    plain = F.transform(pieces, lambda p: F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")),
                                                    F.lit("\\n"), F.lit("\n")))
    return (F.when(text == F.lit(NULL_MARK), F.lit(None).cast("string"))
            .when(text.contains("\\"), F.array_join(plain, "\\"))
            .otherwise(text))


def classify_export_lines(exports: DataFrame) -> DataFrame:
    """Every export line with ``status`` ('skipped', 'parsed', 'quarantined'), ``reason`` and typed fields.

    The work is staged: the line is cleaned and split once, the seven fields
    are taken from the split once, and the checks then read those columns, so
    no step repeats the split or the conversions.
    """
    raw = F.col("line")
    cleaned = exports.select(
        "export_id", "line_no", "line",
        F.when(raw.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw).alias("_line"))
    split = cleaned.select("*", F.split("_line", "\t", -1).alias("_fields"))
    fields = split.select(
        "export_id", "line_no", "line", "_line", F.size("_fields").alias("_n"),
        *[F.try_element_at("_fields", F.lit(i + 1)).alias(f"_f{i}") for i in range(7)])
    typed = fields.select(
        "*", _timestamp(F.col("_f0")).alias("bucket_ts"),
        _count_ok(F.col("_f1")).alias("_cid_ok"), _count_ok(F.col("_f2")).alias("_flows_ok"))
    flag = F.col("_f3")
    skipped = F.coalesce(F.col("_line").rlike(r"^\s*$"), F.lit(True)) | (F.col("_line") == F.lit(HEADER_LINE))
    reason = (F.when(F.col("_n") != 7, F.lit("field_count"))
              .when(F.col("bucket_ts").isNull(), F.lit("bucket_ts"))
              .when(~F.col("_cid_ok"), F.lit("customer_id"))
              .when(~F.col("_flows_ok"), F.lit("flows"))
              .when(~F.coalesce(flag.isin("true", "1", "false", "0", NULL_MARK), F.lit(False)), F.lit("error")))
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("parsed")).otherwise(F.lit("quarantined"))
    return typed.select(
        "export_id", "line_no", "line", status.alias("status"), F.when(~skipped, reason).alias("reason"),
        "bucket_ts", F.when(F.col("_cid_ok"), F.col("_f1").cast("long")).alias("customer_id"),
        F.when(F.col("_flows_ok"), F.col("_f2").cast("long")).alias("flows"),
        F.when(flag.isin("true", "1"), F.lit(True)).when(flag.isin("false", "0"), F.lit(False)).alias("error"),
        _unescape(F.col("_f4")).alias("drop_reason"), _unescape(F.col("_f5")).alias("modules"),
        _unescape(F.col("_f6")).alias("region_id"))


def flow_export_ingest(exports: DataFrame) -> DataFrame:
    """Typed flow rows of the valid data lines, identified by export_id and line_no."""
    return classify_export_lines(exports).filter(F.col("status") == "parsed").select(*PARSED_COLUMNS)


def flow_export_backfill(flows: DataFrame, exports: DataFrame) -> DataFrame:
    """All flow rows, and once each exported row that the table lacks; ``source`` says where a row comes from.

    Rows are compared by all values but the arrival time, which exported rows
    don't have; NULLs are equal to each other.
    """
    values = PARSED_COLUMNS[2:]
    exported = flow_export_ingest(exports).select(*values).distinct()
    same = [flows[c].eqNullSafe(exported[c]) for c in values]
    missing = exported.join(flows, same, "left_anti").withColumn("ingest_ts", F.lit(None).cast("timestamp"))
    return flows.withColumn("source", F.lit("table")).unionByName(missing.withColumn("source", F.lit("export")))


def flow_lines(flows: DataFrame) -> DataFrame:
    """Each flow row as one line: its columns in table order, separated by tabs.

    Times are UTC, with a fraction if they have one. ``\\N`` is NULL; tabs, line
    feeds and backslashes within a text are escaped, a carriage return is not.
    """
    def text_of(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            micros = F.unix_micros(value)
            part = F.pmod(micros, F.lit(T.MICROS))
            seconds = T.local_text(((micros - part) / T.MICROS).cast("long"), F.lit("UTC"))
            return F.when(part == 0, seconds).otherwise(F.concat(seconds, F.lit("."), F.lpad(part.cast("string"), 6, "0")))
        text = value.cast("string")
        for plain, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n")):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return text

    return flows.select(F.concat_ws("\t", *[F.coalesce(text_of(f), F.lit(NULL_MARK)) for f in FLOWS.fields]).alias("value"))


def flows_of_lines(lines: DataFrame) -> DataFrame:
    """The flow rows that ``flow_lines`` wrote as text (``value``), with the flow table's types."""
    def typed(text: Column, field: StructField) -> Column:
        if isinstance(field.dataType, TimestampType):
            part = F.rpad(F.substring(text, 21, 6), 6, "0").cast("long")
            return F.timestamp_micros(F.unix_micros(_timestamp(F.substring(text, 1, 19))) + part)
        return _unescape(text).cast(field.dataType)

    split = lines.select(F.split("value", "\t", -1).alias("fields"))
    return split.select(*[typed(F.col("fields")[i], f).alias(f.name) for i, f in enumerate(FLOWS.fields)])


def flow_export_audit(exports: DataFrame) -> DataFrame:
    """Per export: lines, skipped, parsed and quarantined lines by reason."""
    classified = classify_export_lines(exports)
    counts = [F.count(F.lit(1)).alias("lines"),
              F.count(F.when(F.col("status") == "skipped", 1)).alias("skipped"),
              F.count(F.when(F.col("status") == "parsed", 1)).alias("parsed")]
    counts += [F.count(F.when((F.col("status") == "quarantined") & (F.col("reason") == r), 1)).alias(f"bad_{r}")
               for r in REASONS]
    return classified.groupBy("export_id").agg(*counts)


# Reference queries (DuckDB) that the tests compare the parser with.
def _classified_lines_sql() -> str:
    tab, nl = "chr(9)", "chr(10)"
    header = " || chr(9) || ".join(f"'{c}'" for c in EXPORT_FIELDS)
    ts_shape = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

    def count_ok(x: str) -> str:
        return f"(coalesce(regexp_full_match({x}, '[0-9]+'), FALSE) AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"

    def unescape(x: str) -> str:
        return (f"CASE WHEN {x} = '\\N' THEN NULL WHEN contains({x}, '\\') THEN array_to_string(list_transform("
                f"string_split({x}, '\\\\'), lambda p: replace(replace(p, '\\t', {tab}), '\\n', {nl})), '\\') "
                f"ELSE {x} END")

    ts = (f"CASE WHEN coalesce(regexp_full_match(f[1], {ts_shape}), FALSE) AND CAST(substr(f[1], 18, 2) AS INTEGER) < 60 "
          f"AND CAST(substr(f[1], 1, 4) AS INTEGER) >= 1 "
          f"THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END")
    return f"""
WITH l AS (SELECT export_id, line_no, line,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS ln
           FROM flow_exports),
c AS (SELECT *, string_split(ln, {tab}) AS f FROM l),
k AS (SELECT *, regexp_full_match(ln, '[ \\t\\n\\x0B\\f\\r]*') OR ln = {header} AS skipped, len(f) AS n,
             {ts} AS ts FROM c),
r AS (SELECT *, CASE WHEN n <> 7 THEN 'field_count' WHEN ts IS NULL THEN 'bucket_ts'
                     WHEN NOT {count_ok('f[2]')} THEN 'customer_id' WHEN NOT {count_ok('f[3]')} THEN 'flows'
                     WHEN f[4] NOT IN ('true', '1', 'false', '0', '\\N') THEN 'error' END AS reason FROM k)
SELECT export_id, line_no, line,
       CASE WHEN skipped THEN 'skipped' WHEN reason IS NULL THEN 'parsed' ELSE 'quarantined' END AS status,
       CASE WHEN NOT skipped THEN reason END AS reason, ts AS bucket_ts,
       CASE WHEN {count_ok('f[2]')} THEN TRY_CAST(f[2] AS BIGINT) END AS customer_id,
       CASE WHEN {count_ok('f[3]')} THEN TRY_CAST(f[3] AS BIGINT) END AS flows,
       CASE WHEN f[4] IN ('true', '1') THEN TRUE WHEN f[4] IN ('false', '0') THEN FALSE END AS error,
       {unescape('f[5]')} AS drop_reason, {unescape('f[6]')} AS modules, {unescape('f[7]')} AS region_id
FROM r"""


CLASSIFIED_LINES_SQL = _classified_lines_sql()
FLOW_EXPORT_INGEST_SQL = (f"SELECT {', '.join(PARSED_COLUMNS)} FROM ({CLASSIFIED_LINES_SQL}) "
                          f"WHERE status = 'parsed'")
FLOW_EXPORT_FILES_SQL = "SELECT * FROM flows"
_VALUES = ", ".join(PARSED_COLUMNS[2:])
FLOW_EXPORT_BACKFILL_SQL = (
    f"SELECT {_VALUES}, ingest_ts, 'table' AS source FROM flows UNION ALL SELECT {_VALUES}, NULL, 'export' FROM ("
    f"SELECT {_VALUES} FROM ({FLOW_EXPORT_INGEST_SQL}) EXCEPT SELECT {_VALUES} FROM flows)")
FLOW_EXPORT_AUDIT_SQL = (
    f"SELECT export_id, count(*) AS lines, count(*) FILTER (WHERE status = 'skipped') AS skipped, "
    f"count(*) FILTER (WHERE status = 'parsed') AS parsed, " + ", ".join(
        f"count(*) FILTER (WHERE status = 'quarantined' AND reason = '{r}') AS bad_{r}" for r in REASONS) +
    f" FROM ({CLASSIFIED_LINES_SQL}) GROUP BY export_id")
