"""Byte-pair codec, token files and packing against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlens.llm.bpe import BytePairCodec, encode_and_decode
from lendlens.llm.encoding import TextEncoder
from lendlens.llm.packing import best_fit, pack, sequences, token_pieces
from lendlens.llm.token_files import PerfectHash, Shard, read_token_files, write_token_files

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
SNIPPETS = [*"abcdeTHE 's 'll  \n\t.,!$0123 éßñÜ", "\xa0", " ", "\x1c", "\x85", "İ", "ΟΣ", "ος", "漢字", "😀", "é", "‍",
            "<|endoftext|>", "<|startoftext|>", "\r\n", "the ", "ing", "\x00", "²", "Ⅷ", "  "]


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", FILES)
def test_codec_and_encoder_match_the_library(tokenizers_dir, file):
    library = Tokenizer.from_file(f"{tokenizers_dir}/{file}")
    encoder, codec = TextEncoder(f"{tokenizers_dir}/{file}"), BytePairCodec(f"{tokenizers_dir}/{file}")
    rng = random.Random(2)
    for text in ["", *("".join(rng.choices(SNIPPETS, k=rng.randint(1, 14))) for _ in range(3000)), "word " * 20_000]:
        ids = ids_of(library, text)
        packed = np.array(ids, "<u4").tobytes()
        assert encoder.encode(text) == packed and codec.encode(text) == packed, ascii(text)
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False), ascii(text)


def test_encoding_documents(make_docs, tokenizers_dir):
    texts = ["Plain words", None, "", "Plain words", "naïve café"]
    library = Tokenizer.from_file(f"{tokenizers_dir}/{FILES[0]}")
    rows = encode_and_decode(make_docs(*texts).withColumn("ids", F.lit(0)), f"{tokenizers_dir}/{FILES[0]}").collect()
    for row in rows:
        ids = ids_of(library, texts[row.id])
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(make_docs(), f"{tokenizers_dir}/{FILES[0]}").count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 5000)
    found = PerfectHash.build(keys).slots(keys)
    assert sorted(found) == list(range(5000))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def test_lookups_do_not_count_the_bits_again(monkeypatch):
    keys = np.arange(1000)
    perfect = PerfectHash.build(keys)
    monkeypatch.setattr(np, "cumsum", None)
    assert sorted(perfect.slots(keys)) == list(range(1000))


def test_token_files_round_trip(spark, make_docs, tokenizers_dir, scratch):
    path, rng = f"{tokenizers_dir}/{FILES[1]}", random.Random(4)
    texts = {i * 7 - 50: rng.choice([None, "", "some words " * rng.randint(1, 60)]) for i in range(200)}
    manifest = write_token_files(make_docs(*texts.items()), f"file://{scratch}/ids", path, shard_tokens=500)
    assert manifest.count() > 3
    library, start = Tokenizer.from_file(path), 0
    rows = {r.key: r for r in read_token_files(spark, manifest, f"file://{scratch}/ids").collect()}
    for key in sorted(texts):
        ids = [*ids_of(library, texts[key]), 0]
        assert (rows[key].start, rows[key].length) == (start, len(ids))
        assert np.frombuffer(bytes(rows[key].ids), "<u4").tolist() == ids
        start += len(ids)
    shard = Shard(f"file://{scratch}/ids", manifest.orderBy("first").first().shard)
    assert shard.tokens(-50).tolist() == [*ids_of(library, texts[-50]), 0]
    assert all(shard.tokens(k) is None for k in range(10_000, 10_200))


def test_token_files_of_an_empty_table(spark, make_docs, tokenizers_dir, scratch):
    manifest = write_token_files(make_docs(), f"file://{scratch}/none", f"{tokenizers_dir}/{FILES[1]}")
    assert read_token_files(spark, manifest, f"file://{scratch}/none").count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


@pytest.mark.parametrize("per_task", [40, 65_536])
def test_packed_sequences_hold_every_token_once(make_docs, tokenizers_dir, monkeypatch, per_task):
    monkeypatch.setattr("lendlens.llm.packing.ITEMS_PER_TASK", per_task)
    path, rng = f"{tokenizers_dir}/{FILES[0]}", random.Random(9)
    texts = [None, "", *("word salad, " * rng.randint(0, 90) for _ in range(300))]
    packed = pack(token_pieces(make_docs(*texts).withColumn("item", F.lit(1)), path, 64, with_ids=True), 64).cache()
    rows = packed.collect()
    library = Tokenizer.from_file(path)
    streams = {i: [*ids_of(library, t), 0] for i, t in enumerate(texts)}
    held = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in sequences(packed).collect()}
    assert max(map(len, held.values())) <= 64
    seen = {i: [] for i in streams}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(seen[r.doc_id])
        seen[r.doc_id] += held[r.sequence_id][r.offset:r.offset + r.length]
    assert seen == streams
    assert sum(map(len, held.values())) == sum(map(len, streams.values()))
    assert len(held) <= 1.15 * sum(map(len, streams.values())) / 64 + 1


def test_packing_nothing(make_docs, tokenizers_dir):
    assert pack(token_pieces(make_docs(), f"{tokenizers_dir}/{FILES[0]}", 64), 64).count() == 0
