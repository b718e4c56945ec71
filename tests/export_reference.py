"""A plain-Python reading of the flow export format, used to check the Spark parser line by line."""

from __future__ import annotations

import datetime as dt
import re

HEADER = "bucket_ts\tcustomer_id\tflows\terror\tdrop_reason\tmodules\tregion_id"
LONG_MAX = 2 ** 63 - 1


def _unescape(text):
    if text == "\\N":
        return None
    out, i = [], 0
    while i < len(text):
        if text[i] == "\\" and i + 1 < len(text) and text[i + 1] in "tn\\":
            out.append({"t": "\t", "n": "\n", "\\": "\\"}[text[i + 1]])
            i += 2
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def _count(text):
    if not re.fullmatch(r"[0-9]+", text):
        return None
    value = int(text)
    return value if value <= LONG_MAX else None


def _ts(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def classify(line: str):
    """('skipped', None, None) | ('parsed', None, fields) | ('quarantined', reason, None)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip(" \t\n\x0b\f\r") == "" or line == HEADER:
        return "skipped", None, None
    parts = line.split("\t")
    if len(parts) != 7:
        return "quarantined", "field_count", None
    ts = _ts(parts[0])
    if ts is None:
        return "quarantined", "bucket_ts", None
    cid, flows = _count(parts[1]), _count(parts[2])
    if cid is None:
        return "quarantined", "customer_id", None
    if flows is None:
        return "quarantined", "flows", None
    flags = {"true": True, "1": True, "false": False, "0": False, "\\N": None}
    if parts[3] not in flags:
        return "quarantined", "error", None
    return "parsed", None, (ts, cid, flows, flags[parts[3]], _unescape(parts[4]), _unescape(parts[5]),
                            _unescape(parts[6]))
