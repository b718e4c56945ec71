"""Document operators on small hand-made rows, against brute force, round trips and worked results."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlens.llm import (chain_field, contamination, language_model, licenses, near_duplicates, quality, quotations,
                          repeated_passages, secrets, sorted_shards, tokens, training_order)
from flowlens.llm.words import PLAIN, words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Found string, tokens string, size int"


def words(seed: int, n: int) -> list[str]:
    """Invented words."""
    pick = np.random.default_rng(seed).integers(0, 500, n)
    return [f"w{i}" for i in pick]


LONG = " ".join(words(1, 3000))
TEXTS = [None, "", " \n ", "one", "Équipe\tGO go", LONG, LONG, "a b c d e f g h i j k l", "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and long texts, a repeated row, and columns named like results."""
    rows = [(i, t, None if i % 2 else "en", None, None, "f", None, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))


def test_words_do_not_cross_texts():
    found = words_of(pa.array(["ab", "cd Ab", "", "é-ab"]), PLAIN)
    assert found.first.tolist() == [0, 1, 3, 3, 5]
    assert found.hashes[0] == found.hashes[2] == found.hashes[4] != found.hashes[1]


def test_tokens_round_trip_and_keep_rows(docs, ranks):
    rows = tokens.encode(docs, ranks, "coded", decode=True).collect()
    assert len(rows) == len(TEXTS) + 1 and rows[0].Found == "f"
    encoding = tokens.codec(ranks)
    for row in rows:
        assert row.coded.decoded == (row.text or "").encode()
        assert np.frombuffer(row.coded.ids, "<u4").tolist() == encoding.encode_ordinary(row.text or "")


def test_long_texts_are_cut_at_safe_places(ranks):
    text = "it's  a\n\n tab\t 12 ab!? " * 40
    encoding = tokens.codec(ranks)
    pieces = list(tokens.parts(text, 50))
    assert "".join(pieces) == text and len(pieces) > 5
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("run", [" ", "\n", "\u3000 \t"])
def test_long_white_space_keeps_the_ids_of_the_whole_text(ranks, run):
    """A run that the library can still encode at once, at the start, between words and at the end."""
    for text in (run * 100_000 + "word", "a  b" * 9000 + run * 100_000 + "\nword\n", "word" + run * 100_000):
        assert tokens.encode_text(ranks, text) == tokens.codec(ranks).encode_ordinary(text)
    text = "start " + run * 1_000_000 + "end " * 30_000
    assert tokens.codec(ranks).decode(tokens.encode_text(ranks, text)) == text


def test_quality_counts_match_brute_force(spark, docs):
    text = "a b c a b c\n# x\n# x\n\n a b"
    row = spark.createDataFrame([(text,)], "text string").select(quality.counts_of(F.col("text")).alias("c")).first().c
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 12, 2, 1, 6)
    kept = {r.doc_id: r.q for r in quality.judged(docs, "q").collect()}
    assert kept[0].n_words == 0 and kept[0].base_failed and not kept[0].kept and kept[5].kept
    assert quality.kept_documents(docs).columns == docs.columns
    assert quality.judged(docs.limit(0), "q").count() == 0


def test_quality_limits_follow_the_source(spark):
    """Symbols that are usual in one source are unusual in another."""
    plain = [(i, " ".join(words(i, 80)), "en", "prose") for i in range(120)]
    code = [(1000 + i, " ".join(w + "$" for w in words(i, 80)), "en", "code") for i in range(120)]
    odd = [(5000, " ".join(w + "$" for w in words(7, 80)), "en", "prose")]
    rows = quality.kept_documents(spark.createDataFrame(plain + code + odd, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in rows.select("doc_id").collect()} == {r[0] for r in plain + code}


def test_quality_limits_come_from_the_sketches(spark):
    """Repetition that is usual in one source is too much in another, though no fixed limit changed."""
    def text(seed, repeated):
        return " ".join(words(seed, 120 - 4 * repeated) + ["again", "and", "again", "so"] * repeated)

    def rows(start, source, repeated):
        return [(start + i, text(start + i, repeated(i)), "en", source) for i in range(150)]

    table = rows(0, "songs", lambda i: i % 7) + rows(1000, "news", lambda i: 0) + [(5000, text(7, 8), "en", "songs"), (5001, text(7, 8), "en", "news")]
    found = quality.judged(spark.createDataFrame(table, "doc_id long, text string, lang string, source string"), "q")
    assert [r.doc_id for r in found.where("not q.kept").collect()] == [5001]


def test_near_duplicates_match_brute_force(spark, docs):
    base = words(3, 200)
    rows = []
    for i in range(60):
        copy = list(base)
        for k in range(i % 12):
            copy[(i * 31 + k * 17) % 200] = f"edit{i}x{k}"
        rows.append((i, " ".join(copy)))
    rows += [(100 + i, " ".join(words(50 + i, 150))) for i in range(20)]

    def bag(text):
        w = text.split()
        return Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))

    bags, group = {i: bag(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in bags:
        for b in bags:
            if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == group
    clashing = docs.withColumn("Repeated", F.lit(1))
    kept = near_duplicates.one_of_each(clashing)
    assert kept.columns == clashing.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 3, 4, 5, 7, 8]
    odd = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert odd == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    """Pages are 0.75 similar; those of a pair have some changes in common and are 0.82 similar."""
    base, rows = words(21, 3000), []
    for i in range(80):
        page = list(base)
        places = np.random.default_rng(i // 2).permutation(428)[:72]
        for at in places[:12]:
            page[7 * at + 3] = f"change{i // 2}"
        for at in places[12 + i % 2::2]:
            page[7 * at + 3] = f"change{i // 2}x{i % 2}"
        rows.append((i, " ".join(page)))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i // 2 * 2 for i in range(80)}


def test_near_duplicates_among_many_near_copies(spark):
    """Most copies with four changed words are 0.6 similar to each other; every tenth shares three with the one before."""
    base, rows, changed = words(5, 170), [], {}
    for i in range(300):
        places = np.random.default_rng(i).permutation(33)[:4].tolist()
        changed = {5 * at + 2: f"change{i}x{at}" for at in places} if i % 10 else dict([*changed.items()][:3]) or {2: "first"}
        rows.append((i, " ".join(changed.get(k, word) for k, word in enumerate(base))))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows[1:], "doc_id long, text string"))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    runs = {i: {tuple(t.split()[k:k + 5]) for k in range(166)} for i, t in rows[1:]}
    group = {i: i for i in runs}
    for a in runs:
        for b in range(a + 1, 300):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert classes == group and len(set(group.values())) > 200


def test_shared_passages_match_brute_force(docs):
    items = [("1", LONG[300:700]), ("2", "c D, e"), ("3", None), (None, "go GO"), ("4", "c d e")]
    spark = docs.sparkSession
    found = {r.doc_id: r.s for r in contamination.with_shared_passages(
        docs, spark.createDataFrame(items, "item_id string, text string"), "s").collect()}
    assert found[7].items == ["2", "4"] and [tuple(s) for s in found[7].spans] == [(2, 5)]
    assert found[4].items == [] and [tuple(s) for s in found[4].spans] == [(1, 3)]
    windows, own = set(), LONG.split()
    item = re.findall(r"\w+", LONG[300:700])
    windows = {tuple(item[k:k + 10]) for k in range(len(item) - 9)}
    hit = {p for k in range(len(own) - 9) if tuple(own[k:k + 10]) in windows for p in range(k, k + 10)}
    assert {p for s in found[5].spans for p in range(s.start, s.end)} == hit
    assert found[0].n_words == 0 and not found[0].spans
    empty = contamination.without_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string"))
    assert empty.count() == docs.count() and empty.columns == docs.columns


def test_licenses(spark):
    texts = [None, "Licensed under CC BY-NC 4.0.", "released, under: the MIT license!", "The general public\nlicense", "nothing"]
    rows = licenses.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "f").orderBy("doc_id").collect()
    assert [r.f.labels for r in rows] == [[], ["cc-by", "cc-by-nc"], ["mit"], ["gpl"], []]
    assert [r.f.places for r in rows] == [[], [2], [], [1], []]


def test_notices_of_other_licenses_are_not_mistaken(spark):
    texts = ["Released under the Apache License", "Released under the BSD License", "Licensed under CC BY 4.0",
             "Licensed under the GPL License, Version 2.0", "Licensed under\nthe GPL License,\nVersion 2.0",
             "Licensed under the Apache\nLicense, Version 2.0"]
    rows = licenses.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "f").orderBy("doc_id").collect()
    assert [r.f.labels for r in rows] == [[], [], ["cc-by"], [], [], ["apache"]]


def test_licenses_wrapped_over_lines(spark):
    bsd = ("/*\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted "
           "provided that the following conditions\n * are met:\n */")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal")
    apart = "released\n" + "\n".join(words(5, 9)) + "\nunder the\n" + "\n".join(words(6, 9)) + "\nlicense of MIT"
    texts = [" ".join(words(i, i)) + "\n" + t for t in (bsd, mit) for i in range(0, 70, 3)] + [apart]
    rows = licenses.with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "f").orderBy("doc_id").collect()
    assert [r.f.labels for r in rows] == [["bsd"]] * 24 + [["mit"]] * 24 + [[]]


def test_secrets_by_pattern_and_learned():
    """Every credential here is made up for the test."""
    rng = np.random.default_rng(5)

    def key():
        return "".join(rng.choice(list("0123456789abcdef"), 40))

    train = [f"{' '.join(words(i, 30))} token = \"{key()}\" {' '.join(words(i + 900, 30))}" for i in range(150)]
    field = secrets.learn(train)
    hidden = ["".join(rng.choice(list("0123456789ghjkmn"), 40)) for _ in range(40)]
    texts = [f"{' '.join(words(i + 400, 20))} credential = {k} {' '.join(words(i + 700, 20))}" for i, k in enumerate(hidden)]
    found = secrets.find_secrets(pa.array(texts, pa.large_string()), field)
    right = sum(any(t[a:b] == k for a, b, _ in spans) for t, k, spans in zip(texts, hidden, found))
    assert right >= 36 and sum(map(len, found)) <= 44
    # A pattern matches only the middle of these keys.
    partly = [k[:12] + "g" + key()[:16] + "g" + k[12:22] for k in hidden]
    texts = [f"{' '.join(words(i + 400, 20))} credential = {k}. {' '.join(words(i + 700, 20))}" for i, k in enumerate(partly)]
    found = secrets.find_secrets(pa.array(texts, pa.large_string()), field)
    assert sum(any(k in t[a:b] for a, b, _ in spans) for t, k, spans in zip(texts, partly, found)) >= 36
    clean = secrets.find_secrets(pa.array([" ".join(words(i + 70, 200)) for i in range(50)] + [""], pa.large_string()), field)
    assert sum(map(len, clean)) == 0
    assert secrets.pattern_spans("é token=secret:abcdefghijklmnop") == []
    assert secrets.pattern_spans('Api_Key: "abcdefghijkl" 0123456789abcdef') == [(0, 22, "assign"), (24, 40, "hex")]


def test_secrets_in_few_texts(spark, docs):
    """Where there is too little to learn from, the patterns still count. The credential is made up for the test."""
    for texts in ([], ["token=abcdefghijklm"], ["x " * 20_000 + "token=abcdefghijklm", None]):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = secrets.with_secrets(table, secrets.fit(table), "found").collect()
        assert [len(r.found) for r in found] == [int("token" in (t or "")) for t in texts]


def test_viterbi_matches_full_search():
    rng = np.random.default_rng(0)
    field = chain_field.ChainField(rng.normal(size=(9, 3)) * 3, rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (300, 1))
    first = np.array([0, 0, 7, 100, 300])
    got = chain_field.decode(field, features, first)
    own = chain_field.scores(field, features)
    for a, b in zip(first[:-1], first[1:]):
        if a == b:
            continue
        best, back = own[a] + field.steps[0], []
        for t in range(a + 1, b):
            paths = best[:, None] + field.steps
            back.append(paths.argmax(0))
            best = paths.max(0) + own[t]
        path = [int((best + field.steps[:, 0]).argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        assert got[a:b].tolist() == path[::-1]


def test_redaction_keeps_columns(docs):
    assert secrets.redacted(docs).columns == docs.columns


def test_counts_beyond_32_bits():
    keys, counts = sorted_shards.summed(np.array([5, 4, 5], np.uint64), np.full(3, 3_000_000_000, np.uint32))
    assert keys.tolist() == [4, 5] and counts.tolist() == [3_000_000_000, 6_000_000_000]


def test_language_model_sums_to_one_and_beats_single_words(spark, docs):
    rows = [(i, "the cat sat on the mat " * 3 + " ".join(words(i, 20))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.train(table.where("doc_id < 150"))
    scored = language_model.with_scores(table.where("doc_id >= 150"), model, "lm").agg(F.sum("lm.score"), F.sum("lm.base_score")).first()
    # The twenty random words of each text can't cost less than this; the repeated phrase costs next to nothing.
    least = -50 * 20 * np.log10(500)
    assert 1.25 * least < scored[0] < least and scored[1] < 1.4 * least
    vocabulary = pa.array([" ".join(sorted({w for i, t in rows[:150] for w in t.split()})) + " unknownword"])
    each, _, _ = language_model.tokens_of(vocabulary)
    the = np.full(len(each), words_of(pa.array(["the"]), language_model.SPACED_LOWER).hashes[0])
    assert abs(language_model.probabilities(model, each, the)[0].sum() - 1) < 1e-9
    odd = language_model.with_scores(docs, language_model.train(docs.limit(0)), "lm")
    assert {r.lm.n_tokens for r in odd.where("doc_id < 3").collect()} == {1}


def test_repeated_passages(spark, docs):
    common = "this very sentence has more than eight words in it."
    rows = [(2, f"Start here. {common}"), (1, f"{common}\nrest"), (3, None), (4, "short line\nshort line"), (None, common)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_units(table.where("doc_id <> 2"))
    assert [tuple(r) for r in found.collect()] == [(4, 11, 21, 4, 0)]
    table = spark.createDataFrame([*rows, (7, common.upper())], "doc_id long, text string")
    found = repeated_passages.repeated_units(table)
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, 11, 12 + len(common), 1, 0), (4, 11, 21, 4, 0), (7, 0, len(common), 1, 0)]
    clean = {r.doc_id: r for r in repeated_passages.without_repeats(table, found).collect()}
    assert clean[7].text == "" and clean[1].text == rows[1][1] and clean[3].text is None
    assert clean[2].text == "Start here." and clean[4].text == "short line\n"


def test_repeated_lines_of_short_sentences(spark):
    """Lines of short sentences repeat as a whole, and parts of them within other lines."""
    short = [f"Go {a} now." for a in words(11, 30)]
    rows = [(1, " ".join(short)), (2, "New.\n" + " ".join(short)), (3, " ".join(["Other start.", *short[7:20], "Other end."])),
            (4, "Ha ha! " * 20), (5, "---\n \n***\n---")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in repeated_passages.without_repeats(table, repeated_passages.repeated_units(table)).collect()}
    assert clean == {1: rows[0][1], 2: "New.\n", 3: "Other start. Other end.", 4: "Ha ha! Ha ha! Ha ha! Ha ha!", 5: "---\n \n***\n"}


def test_quotations(spark):
    """The messages are made up for the test."""
    rows = [(1, "shall we meet on monday"), (2, "Ann wrote:\n> shall we meet on monday\nyes, monday is fine"),
            (5, "> > shall we meet on monday\n> yes, Monday is fine\n\nsee you then, bye"), (6, None), (7, "> who knows this line\nnot me")]
    found = quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("thread_id", "depth").collect()
    assert [(r.thread_id, r.depth, r.message_id, r.parent_id, r.text) for r in found] == [
        (1, 0, 1, None, rows[0][1]), (1, 1, 2, 1, "yes, monday is fine"), (1, 2, 5, 2, "see you then, bye"),
        (6, 0, 6, None, ""), (7, 0, 7, None, "not me")]


def test_replies_to_short_messages(spark):
    """The messages are made up for the test. Of equal short messages the last one before the reply counts."""
    rows = [(1, "lunch today?"), (2, "ok"), (3, "> lunch today?\nyes"), (4, "ok"), (5, "> ok\ngood"), (6, "> > lunch today?\n> yes\nwhere"),
            (7, "> \nnothing quoted"), (8, "> never said\nhm")]
    found = quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: None, 5: 4, 6: 3, 7: None, 8: None}


def test_copied_conversations_keep_their_own_replies(spark):
    """The messages are made up for the test. Two conversations share their second message, a third copies the first."""
    def thread(step, start, opening):
        return [(start, opening), (start + step, f"> {opening}\nthat is fine with me"),
                (start + 2 * step, f"> > {opening}\n> that is fine with me\nthen it is settled")]

    rows = thread(10, 1, "shall we meet on monday") + thread(10, 2, "can we talk on friday") + thread(1, 100, "shall we meet on monday")
    found = quotations.conversations(spark.createDataFrame(rows, "message_id long, text string"))
    assert {r.message_id: r.parent_id for r in found.collect()} == {
        1: None, 11: 1, 21: 11, 2: None, 12: 2, 22: 12, 100: None, 101: 100, 102: 101}


def test_training_order_is_a_permutation_and_resumes(docs, ranks):
    for count in (1, 2, 5, 1000):
        assert sorted(training_order.slots_of(np.arange(count), count, 9).tolist()) == list(range(count))
    order, listed = training_order.write_in_training_order(docs, ranks, key=3, length=64, shard_slots=50)
    everything = list(order.read())
    assert len(everything) == order.count == listed.count()
    assert [a.tolist() for a in order.read(77)] == [a.tolist() for a in everything[77:]]
    encoding = tokens.codec(ranks)
    expected = Counter(i for r in docs.collect() for i in encoding.encode_ordinary(r.text or ""))
    found = Counter(np.concatenate(everything).tolist())
    found.pop(training_order.END)
    assert found == expected
    assert list(training_order.write_in_training_order(docs.limit(0), ranks, key=3)[0].read()) == []


def test_sequences_are_sent_compressed():
    ids = np.random.default_rng(1).integers(0, 300, (200, 1024)).astype("<u2")
    sent = training_order.sent_by_shard(np.arange(200)[::-1], pa.array([row.tobytes() for row in ids]), 100)
    assert sent.column("shard").to_pylist() == [0, 1]
    assert sum(map(len, sent.column("ids").to_pylist())) < 0.7 * ids.nbytes
