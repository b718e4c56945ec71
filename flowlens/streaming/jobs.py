"""Structured Streaming versions of the flow jobs.

Each job reads flow rows (or export lines) with the file stream source, keeps
its aggregate in Spark's checkpointed state or in a table of its own and
writes every micro-batch with ``foreachBatch`` below ``<shared>/flowlens/<job>/``. A batch is
written idempotently (the whole current result replaces the table, or the
batch replaces its own ``batch_id`` partition), so a batch replayed after a
failure leaves the same table, and a restart from the checkpoint neither
loses nor double-counts rows. ``run_until_caught_up`` processes everything
available and stops, which is how scheduled runs and the tests use them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from flowlens import schemas
from flowlens.functions import time as T
from flowlens.functions.columns import is_true, rate, summary_line, total
from flowlens.operators.accounts import with_names
from flowlens.operators.breakdown import metrics_long
from flowlens.operators.ranking import top_n
from flowlens.operators.rules import DEFAULT_RULES, CauseRule
from flowlens.operators.scope import cause_scope, metric_sums
from flowlens.plans import ingest as I
from flowlens.functions.sql import metric_sums_sql, metrics_long_sql, rate_sql, scope_sql
from flowlens.plans.customers import busiest_order, top_customers_sql
from flowlens.plans.hygiene import copies_together
from flowlens.plans.report import customer_blocks, ranked_window_customers, report_documents
from flowlens.sources.sinks import read_if_exists, replace_partitions

# Rows count for their bucket only if they arrive within this long after the bucket ends.
CLOSE_AFTER_SECONDS = 2 * 3600
# Repeats are recognised within this arrival-time distance.
DEDUP_HORIZON_SECONDS = 72 * 3600
EPOCH_DAY = dt.date(1970, 1, 1)
# Spike alerts: minimum bucket flows and failure percentage.
ALERT_MIN_FLOWS = 500
ALERT_MIN_PERCENT = 50.0
# Most files read in one batch, so a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file; file stream sources read folders or globs, not a bare file."""
    return path[:-1] + "[" + path[-1] + "]" if not path.endswith("/") else path


def flow_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Flow rows arriving as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.FLOWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(schemas.FLOW_EXPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _replace_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as its own partition, empty or not, replacing it if the batch runs again."""
    _replace(df, f"{path}/batch_id={batch_id}")


def run_until_caught_up(stream: DataFrame, mode: str, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available, then stop; a later run resumes from ``checkpoint``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def customer_totals(stream: DataFrame, out_dir: str) -> DataFrame:
    """Total and failed flows per customer over all arrived rows; the table is current after each batch."""
    sums = stream.groupBy("customer_id").agg(total("flows").alias("total_flows"),
                                             total(F.when(is_true("error"), F.col("flows"))).alias("failed_flows"))
    run_until_caught_up(sums, "complete", lambda df, _: _replace(df, f"{out_dir}/table"), f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/table")


def failure_breakdown(stream: DataFrame, drop_reasons: DataFrame, regions: DataFrame, out_dir: str,
                      rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """The pooled cause metrics over all arrived rows, joined to static lookups; always one row per rule."""
    sums = cause_scope(stream, drop_reasons, regions, rules).agg(*metric_sums(rules))

    def write(df: DataFrame, _batch_id: int) -> None:
        _replace(metrics_long(df, [], rules), f"{out_dir}/table")

    run_until_caught_up(sums, "complete", write, f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/table")


def top_customers(stream: DataFrame, accounts: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` busiest name groups over all arrived rows, with static account names."""
    sums = stream.groupBy("customer_id").agg(total("flows").alias("total_flows"),
                                             total(F.when(is_true("error"), F.col("flows"))).alias("failed_flows"))

    def write(df: DataFrame, _batch_id: int) -> None:
        named = with_names(df, accounts, ["failed_flows", "total_flows"])
        ranked = top_n(named, n, busiest_order())
        _replace(ranked.select("customer_rank", "customer_id", "name", "failed_flows", "total_flows",
                               rate("failed_flows", "total_flows").alias("percentage"),
                               summary_line("name", "failed_flows", "total_flows").alias("customer_stats")),
                 f"{out_dir}/table")

    run_until_caught_up(sums, "complete", write, f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/table")


def duty_report(stream: DataFrame, accounts: DataFrame, drop_reasons: DataFrame, regions: DataFrame,
                out_dir: str, n: int = 5, k: int = 3, tz: str = "UTC",
                rules: Sequence[CauseRule] = DEFAULT_RULES) -> DataFrame:
    """The on-call report over all arrived rows, rewritten after every batch.

    State holds one row per customer (raw sums, scope total, one sum per rule)
    plus the earliest and latest bucket seen; each batch turns the current
    state into the report with the same ranking and text as the batch report,
    the bounds being the first and last bucket that arrived.
    """
    scope = cause_scope(stream, drop_reasons, regions, rules, keep=["customer_id", "bucket_ts"])
    sums = scope.groupBy("customer_id").agg(
        total("flows").alias("raw_total_flows"), total("failed").alias("raw_failed_flows"), *metric_sums(rules),
        F.min("bucket_ts").alias("_first"), F.max("bucket_ts").alias("_last"))

    def write(df: DataFrame, _batch_id: int) -> None:
        state = df.withColumn("window_id", F.lit(0).cast("long"))
        bounds = state.agg(F.unix_seconds(F.min("_first")).alias("start"),
                           F.unix_seconds(F.max("_last")).alias("end")).select(
            F.lit(0).cast("long").alias("window_id"), F.coalesce("start", F.lit(0)).alias("start"),
            F.coalesce("end", F.lit(0)).alias("end"), F.lit(tz).alias("tz"))
        top = ranked_window_customers(state.drop("_first", "_last"), accounts, n, rules)
        _replace(report_documents(bounds, customer_blocks(top, k, rules)).select("report", "payload"),
                 f"{out_dir}/table")

    run_until_caught_up(sums, "complete", write, f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/table")


def _counted(stream: DataFrame) -> DataFrame:
    """Rows with their bucket and whether they arrived before the bucket closed."""
    bucket = T.bucket_start(F.col("bucket_ts"))
    close_micros = F.unix_micros(bucket) + F.lit((T.BUCKET_SECONDS + CLOSE_AFTER_SECONDS) * T.MICROS)
    return stream.select("customer_id", "flows", "error", "ingest_ts", bucket.alias("bucket"),
                         (F.unix_micros("ingest_ts") <= close_micros).alias("counted"))


def _closed_sums(stream: DataFrame, keys: Sequence[str], out_dir: str, wanted: Column | None = None) -> DataFrame:
    """Sums per key and bucket, appended once when the bucket closes; late rows are appended as counts of their own.

    Each batch adds its sums to the stored sums of the open buckets. Buckets
    whose closing time the newest arrival has passed are appended to
    ``closed`` and leave the open ones, so these stay a few hours' worth. The
    open sums alternate between two slots: a batch reads the slot of the batch
    before and writes the other one, so it can run again after a stop.
    ``wanted`` says which closed sums are worth keeping. The result also holds
    the buckets still open when the input ends.
    """
    measures = ["total_flows", "failed_flows", "counted_rows", "dropped_rows"]
    columns = [*keys, *measures]
    wanted = F.lit(True) if wanted is None else wanted

    def write(df: DataFrame, batch_id: int) -> None:
        counted = F.col("counted")
        sums = _counted(df).groupBy(*keys).agg(
            total(F.when(counted, F.col("flows"))).alias("total_flows"),
            total(F.when(counted & is_true("error"), F.col("flows"))).alias("failed_flows"),
            F.count(F.when(counted, 1)).alias("counted_rows"), F.count(F.when(~counted, 1)).alias("dropped_rows"),
            F.max("ingest_ts").alias("arrived"))
        if batch_id > 0:
            before = df.sparkSession.read.parquet(f"{out_dir}/open/slot={(batch_id - 1) % 2}")
            sums = sums.unionByName(before.filter("counted_rows > 0").select(*columns, "arrived")).groupBy(*keys).agg(
                *[F.sum(m).alias(m) for m in measures], F.max("arrived").alias("arrived"))
        sums = sums.persist()
        newest = sums.agg(F.unix_micros(F.max("arrived"))).first()[0]
        closes = F.unix_micros("bucket") + F.lit((T.BUCKET_SECONDS + CLOSE_AFTER_SECONDS) * T.MICROS)
        is_open = (F.col("counted_rows") > 0) & (closes >= F.lit(newest))
        _replace_batch_partition(sums.filter(~is_open & wanted).select(*columns), f"{out_dir}/closed", batch_id)
        # A row without sums marks the slot's batch, also when no bucket is open.
        mark = df.sparkSession.range(1).select(F.lit(int(batch_id)).alias("batch_id"))
        _replace(sums.filter(is_open).withColumn("batch_id", F.lit(int(batch_id)))
                 .unionByName(mark, allowMissingColumns=True), f"{out_dir}/open/slot={batch_id % 2}")
        sums.unpersist()

    run_until_caught_up(stream, "append", write, f"{out_dir}/checkpoint")
    slots = stream.sparkSession.read.parquet(f"{out_dir}/open")
    last = slots.agg(F.max("batch_id")).first()[0]
    still_open = slots.filter((F.col("batch_id") == last) & (F.col("counted_rows") > 0) & wanted)
    return stream.sparkSession.read.parquet(f"{out_dir}/closed").select(*columns).unionByName(
        still_open.select(*columns))


def bucket_failure_rates(stream: DataFrame, out_dir: str) -> DataFrame:
    """Per-bucket failure rates over rows that arrived before the bucket closed, with dropped-row counts.

    A bucket's totals are stored once, when it closes. Rows that arrive later
    only add to its ``dropped_rows``.
    """
    sums = _closed_sums(stream, ["bucket"], out_dir).groupBy("bucket").agg(
        *[F.sum(c).alias(c) for c in ("total_flows", "failed_flows", "counted_rows", "dropped_rows")])
    return sums.filter("counted_rows > 0").select(
        "bucket", "total_flows", "failed_flows", rate("failed_flows", "total_flows").alias("percentage"),
        "dropped_rows")


def spike_alerts(stream: DataFrame, out_dir: str) -> DataFrame:
    """One alert per closed (customer, bucket) whose counted rows show a high failure rate.

    Alerts are stored as their buckets close; those of buckets still open when
    the input ends come from the stored open sums.
    """
    percentage = rate("failed_flows", "total_flows")
    alarming = (F.col("total_flows") >= ALERT_MIN_FLOWS) & (percentage >= ALERT_MIN_PERCENT)
    return _closed_sums(stream, ["customer_id", "bucket"], out_dir, alarming).select(
        "customer_id", "bucket", "total_flows", "failed_flows", percentage.alias("percentage"))


def flows_dedup(stream: DataFrame, out_dir: str) -> DataFrame:
    """Arriving rows without repeats: a row equal in all values but ingest_ts to an earlier arrival at most
    72 hours before it is dropped; every other row passes with its own ingest_ts.

    Every distinct arrival is stored by arrival day and batch, with whether it
    is a repeat. A batch lists and reads only the days of the 72 hours before
    its first row, however long the stream has run, and writes only its own
    folders, so it can run again after a stop.
    """
    columns = [f.name for f in schemas.FLOWS.fields]
    table = f"{out_dir}/arrivals"

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*columns, F.lit(True).alias("is_new"))
        first = df.agg(F.unix_micros(F.min("ingest_ts"))).first()[0]
        if batch_id > 0 and first is not None:
            since = first - DEDUP_HORIZON_SECONDS * T.MICROS
            days = range(since // (T.DAY_SECONDS * T.MICROS), first // (T.DAY_SECONDS * T.MICROS) + 1)
            names = ",".join(str(EPOCH_DAY + dt.timedelta(days=d)) for d in days)
            before = read_if_exists(df.sparkSession, f"{table}/arrival_day={{{names}}}", table)
            if before is not None:
                before = before.filter((F.col("batch_id") < int(batch_id)) & (F.col("ingest_ts") >= F.timestamp_micros(F.lit(since))))
                rows = rows.unionByName(before.select(*columns, F.lit(False).alias("is_new")))
        # Copies with the same arrival time are repeats whatever came before.
        rows = copies_together(rows).distinct()
        earlier = F.lag("ingest_ts").over(Window.partitionBy(*schemas.FLOW_VALUE_COLUMNS).orderBy("ingest_ts", "is_new"))
        gap = F.unix_micros("ingest_ts") - F.unix_micros(earlier)
        marked = rows.withColumn("repeated", F.coalesce(gap <= DEDUP_HORIZON_SECONDS * T.MICROS, F.lit(False)))
        own = marked.filter("is_new").drop("is_new").withColumns(
            {"arrival_day": T.utc_date(F.col("ingest_ts")), "batch_id": F.lit(int(batch_id))})
        replace_partitions(own, table, ["arrival_day", "batch_id"])

    run_until_caught_up(stream, "append", write, f"{out_dir}/checkpoint")
    return stream.sparkSession.read.schema(StructType([*schemas.FLOWS.fields, StructField("repeated", BooleanType())])).parquet(table).filter(
        "NOT repeated").select(*columns)


def export_ingest(stream: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines as they arrive; parsed rows and quarantined lines go to two tables."""
    def write(df: DataFrame, batch_id: int) -> None:
        classified = I.classify_export_lines(df).persist()
        _replace_batch_partition(classified.filter("status = 'parsed'").select(*I.PARSED_COLUMNS),
                                 f"{out_dir}/flows", batch_id)
        _replace_batch_partition(classified.filter("status = 'quarantined'")
                                 .select("export_id", "line_no", "line", "reason"), f"{out_dir}/quarantine", batch_id)
        classified.unpersist()

    run_until_caught_up(stream, "append", write, f"{out_dir}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out_dir}/flows").select(*I.PARSED_COLUMNS)


# Reference queries (DuckDB): the final result of each job once every row has arrived.
def _final_results_sql() -> dict[str, str]:
    bucket = "to_timestamp(floor(epoch(bucket_ts) / 900) * 900)"
    counted = (f"epoch_us(ingest_ts) <= epoch_us({bucket}) + "
               f"{(T.BUCKET_SECONDS + CLOSE_AFTER_SECONDS) * T.MICROS}")
    failed = "CAST(coalesce(sum(CASE WHEN error THEN flows END), 0) AS BIGINT)"
    values = "bucket_ts, customer_id, flows, error, drop_reason, modules, region_id"
    return {
        "customer_totals": (f"SELECT customer_id, CAST(sum(flows) AS BIGINT) AS total_flows, {failed} AS failed_flows "
                            f"FROM flows GROUP BY customer_id"),
        "failure_breakdown": (f"WITH s AS ({scope_sql('TRUE')}), w AS (SELECT {metric_sums_sql(DEFAULT_RULES)} "
                              f"FROM s) {metrics_long_sql('w', [], DEFAULT_RULES)}"),
        "top_customers": top_customers_sql(where="TRUE"),
        "bucket_failure_rates": (
            f"SELECT bucket, total_flows, failed_flows, {rate_sql('failed_flows', 'total_flows')} AS percentage, "
            f"dropped_rows FROM (SELECT {bucket} AS bucket, "
            f"CAST(coalesce(sum(flows) FILTER (WHERE {counted}), 0) AS BIGINT) AS total_flows, "
            f"CAST(coalesce(sum(flows) FILTER (WHERE {counted} AND error), 0) AS BIGINT) AS failed_flows, "
            f"count(*) FILTER (WHERE {counted}) AS counted_rows, count(*) FILTER (WHERE NOT ({counted})) AS dropped_rows "
            f"FROM flows GROUP BY 1) WHERE counted_rows > 0"),
        "spike_alerts": (
            f"SELECT customer_id, bucket, total_flows, failed_flows, percentage FROM ("
            f"SELECT customer_id, {bucket} AS bucket, CAST(sum(flows) AS BIGINT) AS total_flows, {failed} AS failed_flows, "
            f"{rate_sql(failed, 'sum(flows)')} AS percentage FROM flows WHERE {counted} GROUP BY 1, 2) "
            f"WHERE total_flows >= {ALERT_MIN_FLOWS} AND percentage >= {ALERT_MIN_PERCENT}"),
        "flows_dedup": (
            f"SELECT {values}, ingest_ts FROM (SELECT *, lag(ingest_ts) OVER (PARTITION BY {values} ORDER BY ingest_ts) "
            f"AS prev FROM flows) WHERE prev IS NULL OR epoch_us(ingest_ts) - epoch_us(prev) > "
            f"{DEDUP_HORIZON_SECONDS * T.MICROS}"),
    }


FINAL_RESULTS_SQL = _final_results_sql()
