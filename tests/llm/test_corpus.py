"""Corpus operators on small hand-made rows, against brute force or an exact
round trip.  All texts, credentials and labels are made up for the tests."""

import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featurepanel.llm import decontamination, knn, language_model, license_scan, mixing, near_duplicates, secret_scan, sharding, toxicity, warc

DOCS = "doc_id long, text string, extra int"


def sentence(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(words))


def make(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_secret_spans_equal_plain_regexes(spark):
    texts = [
        None, "", "é password: hunter2hunter, token==abc", 'API_KEY = "abcdef" secrettoken=x.y_z-1',
        "AKIA" + "A1" * 9 + " " + "0a" * 20, "token=password=abcdef12 AKIA12", "x" * 50_000 + " passwd:longenough\n" + "f" * 30,
        "-----BEGIN RSA PRIVATE KEY-----\nghp_" + "a" * 36,
    ]
    found = make(spark, list(enumerate(texts))).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s")).collect()
    for row in found:
        want = []
        for order, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, texts[row.doc_id] or "", re.ASCII):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    want.append((m.start(), order, rule.kind, m.end()))
        assert [(s.start, s.kind, s.end) for s in row.s] == [(a, k, e) for a, _, k, e in sorted(want)]
    assert sum(len(row.s) for row in found) >= 9


def test_license_notices(spark):
    texts = [None, "", "All rights\nreserved. ALL RIGHTS RESERVED", "body\nReleased under the MIT License.", "general license public", "Licensed under CC BY-NC 4.0."]
    docs = make(spark, list(enumerate(texts)))
    rows = {r.doc_id: r.n for r in docs.select("doc_id", license_scan.license_notices(docs).alias("n")).collect()}
    assert rows[0] == rows[1] and rows[0].n_words == 0 and rows[0].labels == []
    assert rows[2].places == [0, 3] and rows[2].phrases == ["reserved"] and rows[2].score == 1.0
    assert rows[3].labels == ["mit"] and rows[3].phrases == []
    assert rows[4].labels == [] and rows[4].places == []
    assert rows[5].phrases == ["cc-by"] and "cc-by-nc-4.0" in rows[5].labels


def test_license_notices_across_lines_but_not_scattered(spark):
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    scattered = "released last week " + sentence(1) + " under the bridge " + sentence(2) + " a fishing license"
    docs = make(spark, [(0, mpl), (1, bsd), (2, scattered), (3, sentence(3) + " released under the MIT license " + sentence(4))])
    found = {r.doc_id: r.labels for r in docs.select("doc_id", license_scan.license_notices(docs)["labels"].alias("labels")).collect()}
    assert found == {0: ["mpl-2.0"], 1: ["bsd"], 2: [], 3: ["mit"]}


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, sentence(i, 5 + i % 40), 1) for i in range(400)] + [(1000 + i, sentence(i // 2), 1) for i in range(60)]
    rows += [(2000 + i, "same text everywhere", 1) for i in range(300)] + [(None, None, None), (None, None, None), (7, "", 1)]
    found = sharding.shard_documents(make(spark, rows, DOCS), shards=4).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    pairs = found[found.copies == 2]
    assert pairs.groupby("text_crc32").shard.nunique().mean() < 1.3
    assert sharding.shard_documents(make(spark, [])).count() == 0


def test_mix_reaches_targets_and_keeps_documents(spark):
    plain = [(i, sentence(i), "good") for i in range(150)]
    noisy = [(500 + i, " ".join(w + "###" for w in sentence(i).split()), "bad") for i in range(50)]
    docs = make(spark, plain + noisy + [(None, None, None), (9, "", None)], "doc_id long, text string, domain string")
    marked = mixing.with_marks(docs)
    table = mixing.fit_domains(marked)
    mixed = mixing.fit_mix(marked, table, {"good": 0.9, "bad": 0.1}, least_rate=1.0).apply(marked).toPandas()
    tokens = mixed.mix.map(lambda m: m.tokens * m.rate).groupby(mixed.domain).sum()
    assert abs(tokens["good"] / tokens.sum() - 0.9) < 0.02
    assert mixed.mix.map(lambda m: m.copies).min() >= 1 and len(mixed) == 202
    none = mixing.fit_domains(marked.where("false"))
    assert mixing.fit_mix(marked, none, {"good": 1.0}).apply(marked).where("mix.rate != 1").isEmpty()


def test_toxicity_reads_whole_words():
    """Long words that differ at their end, and text without blanks."""
    first, second = toxicity.pieces(["a" * 40 + "b", "a" * 40 + "c"])
    assert first[0] != second[0] and (first[1:] == second[1:]).all()
    assert len(set(toxicity.pieces([w * 30 for w in "abcdef"])[:, 0])) == 6
    words = toxicity.Vocabulary()
    assert len(words.encode("今天天气很好我们去公园 and home")) == 11 + 2 + max(toxicity.WIDTHS)
    assert words.encode("今天天气很好我们去公园").tolist() != words.encode("今天天气很好我们去学校").tolist()
    assert len(words.encode("Äpfel und Öl")) == 3 + max(toxicity.WIDTHS)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words, toxic = sentence(i, 40).split(), i % 5 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grumbolt", "snarfle", "dreckwump"]) + rng.choice(["", "en", "ish"])
        rows.append((i, " ".join(words), int(toxic)))
    net = toxicity.train([r[1] for r in rows[:450]], [r[2] for r in rows[:450]])
    test = make(spark, [r[:2] for r in rows[450:]] + [(-1, None), (-2, "")])
    scores = {r.doc_id: r.score for r in test.select("doc_id", toxicity.toxicity_score(F.col("text"), net).alias("score")).collect()}
    right = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[450:]]
    assert np.mean(right) > 0.95
    assert scores[-1] == scores[-2] < 0.3


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(400, 8)) * 20)
    vectors[100:250] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, vectors[0].tolist())]
    found = knn.top_k(make(spark, rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, k=4, pivots=8, block=50)
    want = set()
    for i in range(0, 400, 20):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:4]
        want |= {(i, r + 1, int(j), int(scores[j])) for r, j in enumerate(best)}
    assert set(map(tuple, found.collect())) == want
    bad = make(spark, [(1, [1.0, None]), (2, [float("nan")]), (3, None), (4, [0.5])], "vec_id long, vector array<double>")
    assert [r.v for r in bad.select(knn.scaled_vector(F.col("vector")).alias("v")).collect()] == [None, None, None, [128.0]]


def test_archives_round_trip(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né"
    pages = [(1, "http://a.example", tricky), (2, "http://b.example\r\nX: 1", "same"), (5, None, "same"), (3, "u", "same"), (4, "u", None), (None, "u", "same")]
    path = tempfile.mkdtemp(prefix="warc-", dir="/tmp") + "/archive"
    warc.write_warc(make(spark, pages, "page_id long, url string, html string"), path)
    rows = {warc_id: r for r in warc.read_warc(spark, path).collect() for warc_id in [r.record_id[10:-1]]}
    assert len(rows) == 6 and bytes(rows["1"].payload).decode() == tricky
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == dict.fromkeys(["2", "3", ""], "<urn:page:5>")
    assert rows["2"].payload_bytes == 4 and rows["2"].payload_digest == rows["5"].payload_digest
    assert rows["4"].payload_bytes == 0 and rows["4"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_benchmark_matches(spark):
    items = [(1, sentence(900, 30)), (2, sentence(901, 50)), (3, "too short"), (None, "x"), (4, None)]
    near = sentence(901, 50).split()
    near[1] = "changed"
    half = " ".join(sentence(900, 30).split()[:14])
    docs = [(10, sentence(1) + " " + items[0][1].upper() + ". " + sentence(2)), (11, " ".join(near)), (12, half + " " + sentence(3)), (13, sentence(4)), (14, None), (15, "")]
    found = decontamination.benchmark_matches(make(spark, docs + docs[:1]), make(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(10, 1, 60), (11, 2, 0)}
    assert {r.doc_id: r.similarity for r in found}[10] == 1.0


def test_benchmark_items_cut_off_by_the_ends_of_a_text(spark):
    item = sentence(902, 38)
    words = item.split()
    docs = [(1, sentence(5) + " " + " ".join(words[:-1])), (2, " ".join(words[:-1])), (3, " ".join(words[4:]) + " " + sentence(6)), (4, " ".join(words[:20]))]
    found = decontamination.benchmark_matches(make(spark, docs), make(spark, [(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.start_word, r.n_words, r.similarity) for r in found} == {1: (60, 37, 33 / 34), 2: (0, 37, 33 / 34), 3: (0, 34, 30 / 34)}


def test_short_benchmark_items_match_word_by_word(spark):
    items = [(1, "name the capital"), (2, "Seven"), (3, sentence(903, 20)), (4, "")]
    docs = [(1, sentence(7) + " Name the capital!"), (2, "name that capital"), (3, "seven"), (4, "name the"), (5, None), (6, sentence(903, 20) + " seven seven")]
    found = decontamination.benchmark_matches(make(spark, docs), make(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in found} == {(1, 1, 60, 3), (3, 2, 0, 1), (6, 2, 20, 1), (6, 3, 0, 20)}


def test_benchmark_matches_equal_all_windows(spark):
    """Every window of an item's length with a similarity of 0.8 is found."""
    rng = random.Random(3)
    items = [(i, sentence(910 + i, 60)) for i in range(6)]
    docs = []
    for i in range(60):
        words = items[i % 6][1].split()
        for at in rng.sample([0, 1, 2, 58, 59, 20, 40], i % 4):
            words[at] = "edited"
        docs.append((i, " ".join([sentence(920 + i, i), *words, sentence(990 + i, 9)])))

    def shingles(words):
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    want = set()
    for doc_id, text in docs:
        words = text.split()
        for item_id, item in items:
            other = shingles(item.split())
            windows = [shingles(words[k : k + 60]) for k in range(len(words) - 59)]
            if any(len(w & other) >= 0.8 * len(w | other) for w in windows):
                want.add((doc_id, item_id))
    found = decontamination.benchmark_matches(make(spark, docs), make(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and 30 <= len(want) < 60


def test_few_unrelated_passages_are_compared_with_an_item(spark):
    def side(key, seed):
        texts = make(spark, [(i, sentence(seed + i, 33)) for i in range(100)], f"{key} long, text string")
        return texts.select(key, decontamination.word_hashes(F.col("text")).alias("words"), F.lit(33).alias("length"))

    assert decontamination.candidates(side("passage", 2000), side("item", 3000)).count() < 0.05 * 100 * 100


def test_leaks_are_dropped_by_text_not_by_id(spark, tmp_path):
    item = sentence(903, 30)
    make(spark, [(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = make(spark, [(None, item), (7, "before " + item), (7, sentence(7)), (None, sentence(8)), (None, None)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(7, sentence(7)), (None, sentence(8)), (None, None)}


def test_near_duplicates_against_brute_force(spark):
    texts = [sentence(i, 80) for i in range(40)]
    for i in range(20):
        words = texts[i].split()
        words[-1 - i % 3] = "edited"
        texts.append(" ".join(words))
    texts += [texts[0]] * 30 + ["", "", "two words", "Two  words!"]
    docs = make(spark, [*enumerate(texts), (500, None), (501, None)])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    sets = [set(s.tolist()) for s in near_duplicates.shingle_sets(texts)]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or (sets[i] | sets[j]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert [found[i].class_id for i in range(len(texts))] == label
    assert found[500].class_id == 500 and found[501].keeper
    assert near_duplicates.one_per_class(docs.union(docs.where("doc_id = 3"))).count() == len(set(label)) + 2


@pytest.mark.parametrize("block", [1, 5, 64])
def test_all_texts_of_a_bucket_meet(spark, block):
    sketch = make(spark, [(n, n, [7, n // 4, n // 4]) for n in range(12)] + [(99, None, None)], "doc_id long, node long, bands array<long>")
    met = near_duplicates._block_pairs(near_duplicates._meetings(sketch, block)).toPandas()
    # The third band repeats the buckets of the second.
    assert set(zip(met.band, met.value)) == {(0, 7), (1, 0), (1, 1), (1, 2)}
    pairs = []
    for (band, _, low, high), texts in met.groupby(["band", "value", "low", "high"]):
        both = [(a, b) for a in texts.itertuples() for b in texts.itertuples() if a.node < b.node]
        pairs += [(band, a.node, b.node) for a, b in both if low == high or a.own != b.own]
    every = [(a, b) for a in range(12) for b in range(a + 1, 12)]
    assert sorted(pairs) == [(0, a, b) for a, b in every] + [(1, a, b) for a, b in every if a // 4 == b // 4]


def alike_texts(texts):
    """For each text the others with a similarity of at least 0.8."""
    sets = [set(s.tolist()) for s in near_duplicates.shingle_sets(texts)]
    return [{j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]


def test_near_duplicates_among_texts_with_a_common_passage(spark):
    """Pairs of near duplicates are found among hundreds of texts that share a
    long passage with all others but are not like them."""
    passage = sentence(5000, 184)
    texts = []
    for i in range(200):
        own = sentence(6000 + i, 30).split()
        texts += [" ".join([passage, *own]), " ".join([passage, *own[:9], *sentence(7000 + i, 21).split()])]
    alike = alike_texts(texts)
    assert all(alike[i] == {i ^ 1} for i in range(400))
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(make(spark, list(enumerate(texts)))).collect()}
    assert [found[i].class_id for i in range(400)] == [i - i % 2 for i in range(400)]


def test_near_duplicate_links_count_every_text(spark):
    words = sentence(8000, 120).split()
    texts = [" ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(100)] + [sentence(8001)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(make(spark, list(enumerate(texts))), block=30).collect()}
    assert [found[i].links for i in range(101)] == [len(a) for a in alike_texts(texts)] == [99] * 100 + [0]


@pytest.mark.parametrize("most_frequent, most_common", [(0, 0), (2, 0), (2, 100), (1000, 0), (1000, 2), (1000, 100)])
def test_backoff_scores(spark, most_frequent, most_common):
    texts = ["a b a b", "a b c", "z", None, ""]
    found = {r.doc_id: r for r in language_model.backoff_scores(make(spark, list(enumerate(texts))), most_frequent=most_frequent, most_common=most_common).collect()}
    pairs, singles = {}, {"^": 0}
    for text in filter(None, texts):
        words = ["^", *text.split()]
        for before, word in zip(words, words[1:]):
            pairs[before, word] = pairs.get((before, word), 0) + 1
            singles[word] = singles.get(word, 0) + 1
        singles["^"] += 1
    total = sum(singles.values()) - singles["^"]
    for i, text in enumerate(texts[:3]):
        words = ["^", *text.split()]
        logs = [np.log(pairs[p] / singles[p[0]]) if pairs[p] >= 2 else np.log(0.4 * singles[p[1]] / total) for p in zip(words, words[1:])]
        assert found[i].score == pytest.approx(np.mean(logs))
    assert found[3].n_words == found[4].n_words == 0 and found[3].score is None
