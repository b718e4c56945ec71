"""Failure-cause rules, held as data.

A rule counts the failed flows of a lookup copy when one column of the copy
contains a pattern, ignoring case, optionally only for rows without a recorded
drop reason. Rules may overlap and need not cover every failure, so each is
evaluated independently rather than as a first-match CASE.
"""

from __future__ import annotations

from dataclasses import dataclass

RULE_COLUMNS = ("category", "drop_reason", "modules")


@dataclass(frozen=True)
class CauseRule:
    order: int
    label: str
    column: str
    pattern: str
    empty_reason_only: bool = False

    def __post_init__(self):
        if self.column not in RULE_COLUMNS:
            raise ValueError(f"rule column must be one of {RULE_COLUMNS}, got {self.column!r}")

    @property
    def on_category(self) -> bool:
        return self.column == "category"


# The seven cause metrics of the on-call report, in report order:
# (order, label, column searched, pattern, only rows with drop_reason = '').
DEFAULT_RULES = (
    CauseRule(1, "Customer Configuration Issues", "category", "Customer Configuration Not Complete"),
    CauseRule(2, "Platform Issues - Known issues", "category", "Platform Issues"),
    CauseRule(3, "Platform Issues - Unknown issues", "drop_reason", "", True),
    CauseRule(4, "Platform Potential MITM Issues", "modules", "tls", True),
    CauseRule(5, "Client/Application Issues", "category", "Client/Application Issues"),
    CauseRule(6, "Origin Issues", "category", "Origin Issues"),
    CauseRule(7, "Policy Issues", "category", "Valid Policy Drops"),
)

# Two further example rules used by the custom-rule breakdown by default.
EXAMPLE_EXTRA_RULES = (
    CauseRule(8, "DNS Module Failures", "modules", "dns"),
    CauseRule(9, "Timeouts", "category", "timeout"),
)


def rules_from_tuples(rows) -> tuple[CauseRule, ...]:
    """Build rules from ``(order, label, column, pattern, empty_reason_only)`` tuples."""
    rules = tuple(CauseRule(int(o), str(l), str(c), str(p), bool(e)) for o, l, c, p, e in rows)
    orders = [r.order for r in rules]
    if len(set(orders)) != len(orders):
        raise ValueError("rule orders must be unique")
    return rules


def metric_column(rule: CauseRule) -> str:
    return f"m{rule.order}"
