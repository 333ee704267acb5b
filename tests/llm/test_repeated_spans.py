"""Removal of repeated strings against a brute-force search of all 50-byte windows."""

import numpy as np
import pytest

from llm_rows import rows_of, texts_of
from panelcast.llm import repeated_spans
from panelcast.llm.suffix_names import PADDING, least_among_equals


def expected(texts):
    oldest = {}
    for doc_id, text in sorted(texts):
        data = text.encode()
        for i in range(len(data) - 49):
            oldest.setdefault(data[i:i + 50], doc_id)
    rows = []
    for doc_id, text in texts:
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49):
            if oldest[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        rows.append((doc_id, len(data), int(gone.sum()), runs, kept))
    return sorted(rows, key=repr)


def found(docs):
    return sorted(((*row[:4], bytes(row[4])) for row in repeated_spans.remove_repeated_spans(docs).collect()), key=repr)


def test_repeated_spans(documents):
    assert found(documents) == expected(texts_of(documents))


def test_overlapping_and_periodic_repeats(spark):
    # Made-up texts: periodic strings, shifted copies and repeats that meet or overlap.
    rng = np.random.default_rng(5)
    base = "".join(rng.choice(list("abcdef "), 900))
    rows = [(3, "ab" * 80), (1, "ba" * 30), (2, "x" * 49), (4, "x" * 51), (9, "x" * 200), (7, base)]
    for n in range(10, 40):
        a, b, c = sorted(rng.integers(0, 900, 3).tolist())
        rows.append((n, base[a:b] + "|" * int(rng.integers(0, 2)) + base[b - 20 if b > 20 else 0:c] + base[a:a + 60]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == expected(rows)


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffix_names_match_all_windows(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(97, 97 + letters, 700).astype(np.uint8)
    text[400:520] = text[31:151]
    data = np.concatenate([text, np.zeros(PADDING, np.uint8)])
    at = np.flatnonzero(rng.random(651) < 0.7)
    value = rng.integers(0, 1000, len(at))
    least = {}
    for i, v in zip(at, value):
        window = text[i:i + 50].tobytes()
        least[window] = min(v, least.get(window, v))
    assert least_among_equals(data, at, value).tolist() == [least[text[i:i + 50].tobytes()] for i in at]


def test_long_texts_are_searched_in_pieces(monkeypatch):
    text = bytes(np.random.default_rng(1).integers(97, 123, 5000).astype(np.uint8))
    whole = repeated_spans.anchors(text)
    monkeypatch.setattr(repeated_spans, "PIECE", 700)
    pieces = repeated_spans.anchors(text)
    spread = lambda runs: np.repeat(runs[2], runs[1] - runs[0] + 1).tolist()
    assert spread(pieces) == spread(whole) and len(spread(whole)) == 4951


def test_texts_searched_together_have_the_anchors_of_each_alone():
    # Made-up texts: some too short for a window, some alike, one without text.
    rng = np.random.default_rng(8)
    base = bytes(rng.integers(97, 101, 900).astype(np.uint8))
    texts = [base[a:a + n] for a, n in ((0, 300), (300, 49), (5, 50), (9, 0), (0, 300), (350, 550), (40, 51))]
    owner, *together = repeated_spans.anchors_of_all(texts)
    for n, text in enumerate(texts):
        for whole, alone in zip(together, repeated_spans.anchors(text)):
            assert whole[owner == n].tolist() == alone.tolist()
