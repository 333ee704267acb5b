"""Exact copies, repeated lines and near copies against brute force."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from llm_rows import rows_of, texts_of
from panelcast.llm import bit_table, exact_copies, fingerprints, graph, near_copies, repeated_lines

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def expected_copies(texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[SPACE.sub("", text)].append((-len(text), doc_id))
    return sorted(((doc_id, min(group)[1], len(group), doc_id == min(group)[1],
                    hashlib.sha256(bare.encode()).hexdigest())
                   for bare, group in groups.items() for _, doc_id in group), key=repr)


def test_exact_copies(documents):
    found = exact_copies.find_exact_copies(documents)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert rows_of(found) == expected_copies(texts_of(documents))


def test_a_crowded_filter_changes_nothing(odd_documents, monkeypatch):
    monkeypatch.setattr(bit_table, "MAX_CELLS", 64)
    assert rows_of(exact_copies.find_exact_copies(odd_documents)) == expected_copies(texts_of(odd_documents))


def test_dropping_exact_copies_keeps_whole_rows(documents):
    kept = exact_copies.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    want = [row[0] for row in expected_copies(texts_of(documents)) if row[3]]
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(want)


def test_identical_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (None, "c"), (2, None)], "doc_id long, text string")
    assert rows_of(exact_copies.drop_exact_copies(docs)) == sorted([(1, "a b"), (None, "c"), (2, None)], key=repr)


def test_unique_texts_are_not_shuffled(odd_documents):
    plan = exact_copies.find_exact_copies(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_repeated_lines(documents):
    texts = texts_of(documents)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    want = []
    for doc_id, text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or doc_id == max(holders[key(x)])]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert rows_of(repeated_lines.drop_repeated_lines(documents)) == sorted(want, key=repr)


def components(texts, percent=75):
    sets = {}
    for doc_id, text in texts:
        words = [w for w in SPACE.split(lower(text)) if w]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(doc_id)
    shared = defaultdict(int)
    for docs in holders.values():
        for n, a in enumerate(docs):
            for b in docs[:n]:
                shared[a, b] += 1
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return sorted(((doc_id, len(s), find(doc_id)) for doc_id, s in sets.items()), key=repr)


def test_near_copies(documents):
    assert rows_of(near_copies.find_near_copies(documents)) == components(texts_of(documents))


def test_near_copies_linked_only_through_others(spark):
    # Made-up chains: each text changes a few more words, so its ends are linked only through the middle.
    base = [f"t{n}" for n in range(120)]
    chains = []
    for chain in range(4):
        for step in range(9):
            words = [f"c{chain}{w}" for w in base]
            words[:step * 3] = [f"new{chain}-{n}" for n in range(step * 3)]
            chains.append((100 * chain + (step * 5) % 9, " ".join(words)))
    docs = spark.createDataFrame(chains, "doc_id long, text string")
    want = components(texts_of(docs))
    assert len({row[2] for row in want}) == 4
    assert rows_of(near_copies.find_near_copies(docs)) == want
    kept = near_copies.keep_one_near_copy(docs)
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 100, 200, 300]


def test_near_copies_around_the_threshold_in_a_crowd(spark):
    # Made-up texts drawn from a few shared sentences, so many pairs lie close to the threshold.
    sentences = [" ".join(f"s{n}w{k}" for k in range(9)) for n in range(14)]
    rows = [(n, " ".join(s for k, s in enumerate(sentences) if (n * 2654435761 >> (k + 5)) & 7)) for n in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (75, 85, 95):
        assert rows_of(near_copies.find_near_copies(docs, percent=percent)) == components(rows, percent)


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(n, n + 1) for n in range(40)], [(0, n) for n in range(1, 50)],
                                   [(9, 4), (4, 9), (7, 9), (3, 2), (2, 1), (50, 3)]])
def test_components_of_a_graph(spark, edges):
    root = {n: n for edge in edges for n in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = graph.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert rows_of(found) == sorted(((n, r) for n, r in root.items() if n != r), key=repr)


def test_sketches_never_overstate_a_difference():
    shingler = near_copies.Shingler(5)
    base = [f"w{n}" for n in range(900)]
    for cut in (0, 1, 7, 60, 400, 900):
        a, b = shingler.shingles(" ".join(base)), shingler.shingles(" ".join(base[cut:] + ["new"] * cut))
        flipped = near_copies.parity_sketch(a) ^ near_copies.parity_sketch(b)
        assert sum(int(x).bit_count() for x in flipped.view(np.uint64)) <= len(np.setxor1d(a, b))


def test_fingerprints_are_released_once_they_are_joined():
    prints = [np.array([n, n + 1], np.uint64) << np.uint64(32) for n in range(3)]
    sent = fingerprints._chunk(0, ["a", "b", "c"], [None] * 3, prints, 1)
    assert not prints and len(sent) == 2
