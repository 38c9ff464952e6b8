"""Passages that repeat across documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lendlens.llm import repeats
from lendlens.llm.repeats import level_lengths, without_repeats


def kept_words(texts, window):
    """The same by comparing all windows as they are."""
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    found = []
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(window)}
        found.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return found


@pytest.mark.parametrize("window, block_words", [(35, 1 << 20), (20, 60), (3, 7), (1, 50)])
def test_passages_are_removed_wherever_they_repeat(make_docs, monkeypatch, window, block_words):
    monkeypatch.setattr(repeats, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(repeats, "BUCKET_WORDS", 500)
    rng = random.Random(window)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    passage, short, run = words(60), words(window - 1), ["again"] * 90
    texts = [" ".join(words(rng.randrange(80))) for _ in range(60)]
    texts += [" ".join([*words(9), *passage, *words(5)]) for _ in range(20)]
    texts += [" ".join([*words(4), *passage[i:i + 40]]) for i in (0, 7, 25)] + [" ".join([*short, *words(3)])] * 3
    texts += [" ".join(run), "\t".join(words(50)) + "\n\x0b", None, "", " \n ", "é\x1cü\xa0x", texts[0], "x " * 3000]
    docs = make_docs(*texts).withColumnRenamed("lang", "kept")
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs, window).collect()}
    assert [rows[i] for i in range(len(texts))] == kept_words(texts, window)


def test_tables_without_documents_or_without_ids(make_docs):
    assert without_repeats(make_docs(), 35).count() == 0
    rows = without_repeats(make_docs((None, "a b"), (1 << 60, "a b"), (1 << 60, "a b")), 2).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 2), (1 << 60, 2), (1 << 60, 2)]


def test_lengths_at_most_double_from_level_to_level():
    assert level_lengths(35) == [9, 18, 35] and level_lengths(5) == [5] and level_lengths(64) == [8, 16, 32, 64]
