"""Ranked search against a plain scorer, on texts made up for the tests."""

import math
import random
import re

import pytest

from featurepanel.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ranked(docs, items, k):
    """The scores by their definition, document by document."""
    def words(text):
        return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = [(doc_id, words(text)) for doc_id, text in docs]
    n, length = sum(bool(own) for _, own in texts), sum(len(own) for _, own in texts)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, own in texts:
            score = 0
            for term in words(text):
                df, tf = sum(term in other for _, other in texts), own.count(term)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += weight * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * len(own) * n // length)))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_ranked_documents_equal_a_plain_scorer(spark, block_bytes):
    rng = random.Random(8)
    vocabulary = ["apple", "Ünit", "unit", "x1", "ÄPFEL", "äpfel", "zebra", "of", "the", "東京", "rare"] + [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) + ".") for i in range(150)]
    docs += [(200 + i, docs[0][1]) for i in range(40)]  # copies that tie
    docs += [(300, None), (301, ""), (302, "--- !"), (None, "the rare zebra"), (5, "the rare rare apple"), (303, "ZEBRA_zebra-zebra " * 3000)]
    items = [(1, "The RARE zebra"), (2, "apple apple Äpfel ÄPFEL 東京"), (3, None), (4, "!!"), (5, "nowhere"), (None, "unit ünit"), (6, docs[0][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    table = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = lexical_search.ranked_documents(frame, table, 7, block_bytes).collect()
    assert sorted(map(tuple, found), key=repr) == ranked(docs, items, 7)


def test_texts_of_one_item_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c")], "item_id long, text string")
    assert {r.doc_id for r in lexical_search.ranked_documents(docs, items).collect()} == {1, 2}
    assert lexical_search.ranked_documents(docs.where("false"), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.where("false")).count() == 0
