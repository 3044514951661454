"""Near-duplicate groups against comparing every pair."""

import random

import numpy as np
import pytest

from cardledger.llm.components import connected_components
from cardledger.llm.near_text import near_duplicates
from cardledger.llm.near_vectors import near_duplicate_vectors


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


@pytest.fixture
def no_broadcasts(spark):
    """Any broadcast of a table fails."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_components_send_no_table_to_the_driver(spark, no_broadcasts):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(21)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_text_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(120)]
    texts = [None, "", " \n", "one two", "One  TWO", "one", "É x y z", "é x y z"]
    # A dense family: many of its members are similar to some others, but not to most.
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randrange(1, 9)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(60)) for _ in range(20)] + [texts[-1]] * 3
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, band string")
    sets = {i: shingles(t, 3) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(
        sets[a] | sets[b])]
    expected = roots(sets, links)
    found = near_duplicates(df, width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.component_id == r.doc_id) for r in found)
    assert len(found) == len(rows)


def test_repeated_rows_and_empty_tables_of_texts(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(df).select("component_id", "kept").collect()), key=str) == [
        (1, True), (1, True), (1, True), (None, True)]
    assert near_duplicates(df.where("false")).count() == 0


@pytest.mark.parametrize("axes", [5, 64])
def test_vector_groups_equal_all_pairs(spark, axes):
    rng = np.random.default_rng(axes)
    centres = rng.standard_normal((12, axes))
    vectors = [(c + rng.standard_normal(axes) * rng.uniform(0, 0.35)).astype(np.float32).tolist()
               for c in centres for _ in range(12)]
    vectors += [vectors[0], vectors[0], [0.0] * axes, None, [float("nan")] * axes, [None] * axes, [1.0], []]
    rows = [(i, v, None if i % 17 == 3 else i % 2) for i, v in enumerate(vectors)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows
            if v and None not in v and label is not None and 0 < np.linalg.norm(v) < np.inf}
    label = {i: r for i, _, r in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and len(unit[a]) == len(unit[b])
             and unit[a] @ unit[b] >= 0.93]
    expected = roots(range(len(rows)), links)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    assert {r.vec_id: r.n_links for r in found} == {i: sum(i in pair for pair in links) for i in expected}


def test_repeated_rows_of_a_vector_count_once(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [1.0, 0.0], 0), (4, [0.0, 1.0], 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4)]


def test_an_empty_table_of_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(df).count() == 0
