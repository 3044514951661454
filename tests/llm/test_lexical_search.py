"""Ranked search against a plain version that counts every term of every document."""

import math
import random
import re
from collections import Counter

from cardledger.llm.lexical_search import ranked_documents

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(items, documents, most):
    counted = [(doc, Counter(plain_terms(text))) for doc, text in documents if doc is not None]
    many = sum(1 for _, own in counted if own)
    total = sum(sum(own.values()) for _, own in counted)
    holders = Counter(term for _, own in counted for term in own)
    result = []
    for item, text in items:
        scores = []
        for doc, own in counted:
            damping = 75 + 25 * sum(own.values()) * many // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * holders[term] + 1)))
                        * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * damping))
                        for term in plain_terms(text) if own[term])
            if score > 0:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(result)


def test_search_equals_plain_version(spark):
    # Made-up texts of few words, so that terms repeat, overlap and tie.
    pick = random.Random(5)
    words = ["ab", "AB", "abc", "b", "ça", "Éa", "éa", "x1", "1", "the", "zz"]
    gaps = [" ", "  ", "\n", "-", "_", ". "]
    text = lambda most: "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, most)))
    documents = [(doc, text(30)) for doc in range(300)]
    documents += [(1000 + copy, documents[7][1]) for copy in range(50)]
    documents += [(2000, None), (2001, ""), (2002, "..."), (2003, "ab " * 100_000), (2004, "z" * 3_000_000), (None, "ab")]
    items = [(item, text(12)) for item in range(20)] + [(50, None), (51, "nowhere"), (52, "")]
    table = spark.createDataFrame(documents, "doc_id bigint, text string").selectExpr("*", "1 AS score", "2 AS n")
    queries = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    want = plain_search(items, documents, 20)
    for item_bytes in (1 << 20, 100):
        got = ranked_documents(queries, table.repartition(5), item_bytes=item_bytes)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == want


def test_search_of_nothing(spark):
    texts = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    documents = texts.withColumnRenamed("item_id", "doc_id")
    assert ranked_documents(texts.limit(0), documents).count() == 0
    assert ranked_documents(texts, documents.limit(0)).count() == 0
