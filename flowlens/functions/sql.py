"""DuckDB SQL fragments used by the reference queries that test the jobs."""

from __future__ import annotations


def pct_text_sql(n: str, d: str) -> str:
    """DuckDB expression for the half-even, two-decimal percentage text of ``n * 100 / d``."""
    q = f"(CAST({n} AS HUGEINT) * 10000 // {d})"
    r = f"(CAST({n} AS HUGEINT) * 10000 % {d})"
    h = f"({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN coalesce({d}, 0) = 0 THEN '0' "
            f"WHEN {h} % 100 = 0 THEN CAST({h} // 100 AS VARCHAR) "
            f"WHEN {h} % 10 = 0 THEN CAST({h} // 100 AS VARCHAR) || '.' || CAST({h} % 100 // 10 AS VARCHAR) "
            f"ELSE CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') END)")


def rate_sql(n: str, d: str) -> str:
    return f"(CASE WHEN coalesce({d}, 0) = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) * 100.0 / CAST({d} AS DOUBLE) END)"


def window_sql(start: int, end: int, column: str = "bucket_ts") -> str:
    return f"{column} BETWEEN to_timestamp({int(start)}) AND to_timestamp({int(end)})"


def display_name_sql(account: str, cid: str) -> str:
    return f"(CASE WHEN {account} IS NULL OR {account} = '' THEN CAST({cid} AS VARCHAR) ELSE {account} END)"


def _quote(text: str) -> str:
    return text.replace("'", "''")


def rule_condition_sql(rule) -> str:
    """DuckDB condition of one cause rule over a lookup-joined scope row (without the error test)."""
    parts = []
    if rule.column in ("category", "drop_reason", "modules"):
        parts.append(f"contains(lower({rule.column}), lower('{_quote(rule.pattern)}'))")
    if rule.empty_reason_only:
        parts.append("drop_reason = ''")
    return " AND ".join(parts) if parts else "TRUE"


def scope_sql(where: str, keep: str = "") -> str:
    """DuckDB relation of flow rows left-joined to both lookups, one row per lookup copy."""
    extra = f"{keep}, " if keep else ""
    return (f"SELECT {extra}f.flows, f.error, f.drop_reason, f.modules, d.category, f.bucket_ts "
            f"FROM flows f LEFT JOIN drop_reasons d ON f.drop_reason = d.drop_reason "
            f"LEFT JOIN regions r ON f.region_id = CAST(r.region_id AS VARCHAR) WHERE {where}")


def metric_sums_sql(rules) -> str:
    out = ["CAST(coalesce(sum(flows), 0) AS BIGINT) AS total_flows"]
    for r in rules:
        out.append(f"CAST(coalesce(sum(CASE WHEN error AND {rule_condition_sql(r)} THEN flows END), 0) AS BIGINT) "
                   f"AS m{r.order}")
    return ", ".join(out)


def metrics_long_sql(wide: str, group: list[str], rules, top_k: int | None = None) -> str:
    """Ranked metric rows from a wide relation, as the Spark jobs produce them."""
    g = ", ".join(group) + ", " if group else ""
    union = " UNION ALL ".join(
        f"SELECT {g}{r.order} AS metric_order, '{_quote(r.label)}' AS metric, m{r.order} AS flows_count, total_flows "
        f"FROM {wide}" for r in rules)
    part = f"PARTITION BY {', '.join(group)} " if group else ""
    body = (f"SELECT {g}CAST(metric_order AS INTEGER) AS metric_order, metric, flows_count, total_flows, "
            f"{rate_sql('flows_count', 'total_flows')} AS percentage, "
            f"CAST(row_number() OVER ({part}ORDER BY {rate_sql('flows_count', 'total_flows')} DESC, metric_order) "
            f"AS INTEGER) AS metric_rank, "
            f"CAST(flows_count AS VARCHAR) || ':' || {pct_text_sql('flows_count', 'total_flows')} || '%' AS value "
            f"FROM ({union})")
    if top_k is not None:
        body = f"SELECT * FROM ({body}) WHERE metric_rank <= {int(top_k)}"
    return body
