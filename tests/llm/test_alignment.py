"""Two tokenizers' tokens against an alignment of whole texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlens.llm.alignment import PAIR, Fragment, align_texts, aligner, cut_ranges, group_text, rate_links

LETTERS = list("ab  \n\té漢字x\r \x1c1'.,ß<>|😀")


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def find(files):
    """The aligner, and beside it the library that the first file was made for."""
    found = aligner(*files)
    found.library = Tokenizer.from_file(files[0])
    found.library.encode_special_tokens = True
    return found


def whole_alignment(find, text):
    """Groups as text, numbers of tokens and links of a text that is tokenized at once; None without tokens."""
    a, b = find.library.encode(f" {text}", add_special_tokens=False).ids, find.b.encode(text or "")
    parts = [find.a.decode_single_token_bytes(i) for i in a], [find.b_bytes[i] for i in b]
    if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
        return None
    ends, others = ([int(x) for x in np.cumsum([len(t) for t in p])] for p in parts)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends) & set(others)):
        p, q = ends.index(end) + 1, others.index(end) + 1
        groups.append(group_text((a[i:p], b[j:q])))
        links.append(a[p - 1] * PAIR + b[q - 1])
        i, j = p, q
    return ";".join(groups), len(a), len(b), links


def odd_texts(number):
    rng = random.Random(number)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(1, 40))) for _ in range(number)]
    return [*texts, "don't <|endoftext|> </s> <0x0A> x", "made▁up", " a", " ", "  ", "\n", "\r\n a", "a\r\nb", None, ""]


def test_fragments_of_any_ranges_join_to_the_whole(find):
    rng = random.Random(5)
    for text in odd_texts(1500):
        expected = whole_alignment(find, text)
        if expected is None:
            continue
        found = [find.align(*r) for r in cut_ranges(f" {text}", rng.randint(1, 12))]
        fragments = [Fragment.load(f[0].dump()) for f in found]
        while len(fragments) > 1:  # in any order of joining
            at = rng.randrange(len(fragments) - 1)
            fragments[at:at + 2] = [fragments[at] + fragments[at + 1]]
        assert (fragments[0].text(), sum(f[1] for f in found), sum(f[2] for f in found),
                [x for f in found for x in f[3].tolist()]) == expected


def test_links_are_counted_over_all_texts(make_docs, files, find):
    texts = [*odd_texts(150), "over and over " * 4000, "漢字" * 3000, "a a▁ " * 900]
    expected = [whole_alignment(find, t) for t in texts]
    counts = Counter(x for e in expected if e for x in e[3])
    most = {}
    for pair, n in counts.items():
        most[pair % PAIR] = max(n, most.get(pair % PAIR, 0))
    docs = make_docs(*texts).withColumnRenamed("source", "row").repartition(3)
    found = {r.doc_id: r for r in rate_links(align_texts(docs, *files, range_chars=500)).collect()}
    assert len(found) == len(texts)
    for i, e in enumerate(expected):
        row = found[i]
        assert (row.groups, row.n_a, row.n_b, row.n_links, row.n_best, row.count_sum) == (
            (e[0], e[1], e[2], len(e[3]), sum(counts[x] == most[x % PAIR] for x in e[3]), sum(counts[x] for x in e[3]))
            if e else ("", 0, 0, 0, 0, 0))


def test_links_joined_by_a_shuffle_are_the_same(make_docs, files, monkeypatch):
    docs = make_docs(*odd_texts(40), (3, "a repeated id"))
    few = sorted(map(str, rate_links(align_texts(docs, *files)).collect()))
    monkeypatch.setattr("lendlens.llm.alignment.BROADCAST_IDS", 0)
    assert sorted(map(str, rate_links(align_texts(docs, *files)).collect())) == few
    assert rate_links(align_texts(make_docs(), *files)).count() == 0
