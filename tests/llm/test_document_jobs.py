"""The document jobs on whole test tables against plain Python, for the columns that can be stated exactly."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from flowlens.llm import contamination, language_model, licenses, quality, secrets, url_reputation
from tests.conftest import data_dir

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(folder):
    return [(i, t or "") for i, t in duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def same(found, columns, expected):
    assert Counter(tuple(r) for r in found.select(*columns).collect()) == Counter(expected)


def test_secrets(spark, folder, texts):
    patterns = [("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12),
                ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16)]

    def expected(doc_id, text):
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, least) in enumerate(patterns)
                       for m in re.finditer(pattern, text) if len(m[1]) >= least)
        numbers = [sum(order == k for _, order, _ in spans) for k in range(3)]
        return (doc_id, *numbers, sha256(",".join(s for _, _, s in spans).encode()).hexdigest())

    same(secrets.document_secrets(spark, folder), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], [expected(*t) for t in texts])


def test_quality(spark, folder, texts):
    def expected(doc_id, text):
        words = SPACED_WORD.findall(text)
        lines = [line for line in text.split("\n") if SPACED_WORD.search(line)]
        runs = Counter(zip(words, words[1:], words[2:]))
        twice = {p for k, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for p in range(k, k + 3)}
        return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice),
                len(words) < 50 or 100 * len(twice) > 50 * len(words))

    same(quality.quality_verdicts(spark, folder), ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
         [expected(*t) for t in texts])


def test_licenses(spark, folder, texts):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}

    def expected(doc_id, text):
        words = PLAIN_WORD.findall(lower(text))
        places = [(k, label) for label, phrase in phrases.items() for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
        at = [k for k, _ in places]
        return doc_id, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))

    same(licenses.document_licenses(spark, folder), ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"],
         [expected(*t) for t in texts])


def test_benchmark_overlap(spark, folder, texts):
    windows = {}
    for item, text in duckdb.sql(f"SELECT item_id, text FROM '{folder}/benchmark.parquet'").fetchall():
        words = PLAIN_WORD.findall(lower(text or ""))
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    sizes = {len(w) for w in windows}

    def expected(doc_id, text):
        words, hit, items = PLAIN_WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        listed = ",".join(sorted(str(i) for i in items if i is not None))
        return doc_id, len(words), len(hit), len(items), sha256(listed.encode()).hexdigest(), bool(hit)

    same(contamination.benchmark_overlap(spark, folder), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
         [expected(*t) for t in texts])


def test_language_model_counts(spark, folder, texts):
    def tokens(text):
        return [*SPACED_WORD.findall(lower(text)), None]

    def out(doc_id):
        return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(w for i, t in texts if not out(i) for w in tokens(t))
    below = sum(counts.values()) + len(counts) + 1
    found = language_model.document_likelihoods(spark, folder)
    rows = [(i, out(i), len(tokens(t)), sum(w in counts for w in tokens(t)), sum(counts.values())) for i, t in texts]
    same(found, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"], rows)
    scores = sorted(sum(math.log10((counts[w] + 1) / below) for w in tokens(t)) for _, t in texts)
    assert sorted(r.base_score for r in found.collect()) == pytest.approx(scores, abs=1e-6)


def test_page_rules(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def expected(page_id, url):
        place = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(place[1]), place[2]) if place else ("", "")
        fitting = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fitting, key=len, default=None)
        return page_id, host, path, rule, rules.get(rule, "allow")

    rows = duckdb.sql(f"SELECT page_id, url FROM '{folder}/pages.parquet'").fetchall()
    found = url_reputation.page_verdicts(spark, folder)
    same(found, ["page_id", "host", "path", "rule"], [expected(*r)[:4] for r in rows])
    assert {r.rule: r.verdict for r in found.where("rule is not null").collect()}.items() <= rules.items()
