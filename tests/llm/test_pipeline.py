"""The corpus pipeline on a few made-up documents, stage by stage, and on tables of which nothing is left."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 90) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 400, n))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([("1", prose(1000, 30))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def run(spark, folder, rows):
    """Documents and columns after each stage."""
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    out = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        out.append((docs.columns, {r.doc_id: r for r in docs.collect()}))
    return out


def test_each_stage_removes_its_own(spark, folder):
    """The key is made up for the test."""
    clean = [(i, prose(i)) for i in range(30)]
    short, copy, leak = (100, "too short"), (101, clean[3][1]), (102, prose(7000, 60) + " " + prose(1000, 30))
    secret = (103, prose(8000) + " token=abcdefghijklmnop123 " + prose(8001))
    quality, near, bench, secrets, encoded = run(spark, folder, [*clean, short, copy, leak, secret, (104, None)])
    assert quality[0] == near[0] == bench[0] == secrets[0] == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {i for i, _ in clean}
    assert set(quality[1]) == kept | {101, 102, 103} and set(near[1]) == kept | {102, 103}
    assert set(bench[1]) == set(secrets[1]) == set(encoded[1]) == kept | {103}
    assert "abcdefghijklmnop123" not in secrets[1][103].text and secrets[1][103].n_chars == len(secrets[1][103].text)
    assert secrets[1][5].text == clean[5][1] and encoded[1][5].n_tokens > 90


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_nothing_left(spark, folder, rows):
    assert [len(found) for _, found in run(spark, folder, rows)] == [0] * 5
