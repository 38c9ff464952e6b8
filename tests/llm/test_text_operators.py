"""Language, licenses, sharding, archive records and paragraph sketches."""

from __future__ import annotations

import itertools
import random
import re

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from lendlens.llm.archive import derive_records, visible_text
from lendlens.llm.language import fit_language_model, keep_identified, language_of
from lendlens.llm.licenses import NOTICES, find_licenses, license_report
from lendlens.llm.sharding import min_cost_flow, place_blocks, plan_reshard, write_shards
from lendlens.llm.sketches import differing_digests, fingerprint, likeness, paragraph_digests

# Made-up languages: each draws its words from syllables of its own.
SYLLABLES = {"xa": "ka ro mi tu sen", "yb": "blor gwyn tharn ulf", "zc": "ñi çe øu ßa"}


def sentence(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(rng.randint(2, 40)))


def test_language_is_learned_and_held_out_texts_are_identified(spark):
    rng = random.Random(1)
    rows = [(i, sentence(lang, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "123 $$ 45", "yb"), (902, "", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 5 != 0"))
    assert model.labels == sorted(SYLLABLES) and (model.weights == 0).mean() > 0.5
    found = {r.doc_id: r.f for r in docs.select("doc_id", language_of(model, F.col("text")).alias("f")).collect()}
    held = [(found[i].lang_pred == lang) for i, _, lang in rows if i % 5 == 0]
    assert sum(held) / len(held) > 0.95
    assert all(0 <= f.score <= 1 for f in found.values())
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902))
    kept = keep_identified(docs.withColumn("found", F.lit(1)), model, 0.4)
    assert kept.columns == [*docs.columns, "found"] and {900, 901, 902}.isdisjoint(r.doc_id for r in kept.collect())


def test_language_without_anything_to_learn_from(make_docs):
    model = fit_language_model(make_docs(None, "12"))
    assert [r.f.lang_pred for r in make_docs("words").select(language_of(model, F.col("text")).alias("f")).collect()] == ["und"]


def test_documents_without_any_language_label_are_kept(spark, make_docs):
    docs = make_docs("some words", None, "12 $", "", "ñandú").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identified_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4]


def test_license_phrases_and_notices(make_docs):
    notice = re.sub("free of charge", "free of any charge", NOTICES[0][1])  # one word more
    texts = ["Released UNDER the MIT-license. cc by nc, cc by nc", "under the mit x license", None, "", notice + " end",
             "Apache License, Version 2.0", "use copy modify merge " * 30, "cc by", "über cc/by/nc"]
    rows = {r.doc_id: r for r in license_report(make_docs(*texts).withColumn("label", F.lit("clash"))).collect()}
    assert len(rows) == len(texts)
    got = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in rows.items()}
    assert got[0] == (11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit")
    assert got[1][1:] == (0, None, None, "", "") and got[2] == got[3] == (0, 0, None, None, "", "")
    assert got[4][1:] == (0, None, None, "", "mit") and 0.6 <= rows[4].score < 1
    assert got[5][1:] == (1, 0, 0, "apache-2", "apache-2")
    assert got[6][5] == "" and got[7][5] == "" and got[8][1:] == (1, 1, 1, "cc-by-nc", "cc-by-nc")
    assert license_report(make_docs()).count() == 0


def test_related_licenses_are_told_apart(make_docs):
    texts = {label: text for label, text in NOTICES}
    cc = "This work is licensed under a Creative Commons Attribution"
    more = {f"{cc}-Noncommercial-Share Alike 3.0 Unported License.": "cc-by-nc-sa", f"{cc}-Non-Commercial 4.0 International License": "cc-by-nc",
            f"{cc} 3.0 Unported License. No derivatives here.": "cc-by", f"{cc}-NonCommercial 2.5 Generic": "cc-by-nc",
            texts["gpl"].replace("GNU", "GNU Library"): "lgpl", f"{texts['cc-by']}. {texts['cc-by-nc']}": "cc-by,cc-by-nc"}
    wanted = [*((text, label) for label, text in texts.items()), *more.items()]
    rows = {r.doc_id: r.labels for r in license_report(make_docs(*(text for text, _ in wanted))).collect()}
    assert [rows[i] for i in range(len(wanted))] == [label for _, label in wanted]


def test_each_of_many_repeated_notices_is_found(make_docs):
    line = "Licensed under a Creative Commons Attribution 4.0 International License."
    docs = make_docs(line, "\n".join([line] * 5), "\n".join([line] * 20), "\n".join([NOTICES[0][1]] * 3))
    assert {r.doc_id: r.labels for r in license_report(docs).collect()} == {0: "cc-by", 1: "cc-by", 2: "cc-by", 3: "mit"}
    places = {}
    for r in find_licenses(docs).where("label in ('cc-by', 'mit')").collect():
        places.setdefault(r.id, []).append(r.first)
    assert {i: len(set(p)) for i, p in places.items()} == {0: 1, 1: 5, 2: 20, 3: 3}


def test_flow_is_as_cheap_as_the_best_of_all_flows():
    rng = np.random.default_rng(2)
    for _ in range(30):
        supply, cost = rng.integers(0, 4, 3), rng.integers(0, 5, (3, 3))
        demand = rng.permutation(supply) + rng.integers(0, 2, 3)
        flow = min_cost_flow(supply, demand, cost)
        assert (flow >= 0).all() and (flow.sum(1) == supply).all() and (flow.sum(0) <= demand).all()
        splits = [[s for s in itertools.product(range(n + 1), repeat=3) if sum(s) == n] for n in supply.tolist()]
        best = min((np.array(f) * cost).sum() for f in itertools.product(*splits) if (np.sum(f, 0) <= demand).all())
        assert (flow * cost).sum() == best


def test_blocks_that_fit_stay_where_they_are():
    blocks = [(0, b, 10, 1) for b in range(8)] + [(1, b, 10, 1) for b in range(4)] + [(2, b, 10, 1) for b in range(4)]
    placed = place_blocks(blocks, [40, 40, 40, 40])
    assert placed.moved_bytes == 40 and placed.changed == [0, 3]


def test_resharding_keeps_every_row_and_evens_out_bytes(spark, make_docs, scratch):
    docs = make_docs(*("x" * (i % 90) for i in range(2000)), (5000, None)).withColumn("slot", F.lit("old"))
    old = F.when(F.col("doc_id") % 3 == 0, 0).otherwise(F.col("doc_id") % 4)
    plan = plan_reshard(docs, old, 6)
    write_shards(docs, old, plan, f"{scratch}/all")
    rows = spark.read.parquet(f"{scratch}/all").collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + len(r.text or "") + 8
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_unchanged_shards_are_not_written_again(spark, make_docs, scratch):
    docs, old = make_docs(*(["same"] * 400)), F.when(F.col("doc_id") < 100, 1).otherwise(0)
    plan = place_blocks([(0, b, s, n) for b, s, n in _blocks(docs.where("doc_id >= 100"))]
                        + [(1, b, s, n) for b, s, n in _blocks(docs.where("doc_id < 100"))], [2400, 1200, 1200])
    write_shards(docs, old, plan, f"{scratch}/some", only_changed=True)
    assert {r.shard for r in spark.read.parquet(f"{scratch}/some").collect()} == {0, 2} == set(plan.changed)


def test_an_empty_table_and_odd_columns_are_resharded(make_docs, scratch):
    for name, docs in (("none", make_docs()), ("odd", make_docs("a", None, (None, "b")).withColumns({"old": F.lit(1), "file": F.lit("x")}))):
        rows = write_shards(docs, F.lit(0), plan_reshard(docs, F.lit(0), 2), f"{scratch}/{name}")
        assert rows.count() == docs.count() and rows.columns == [*docs.columns, "shard", "slot"]


def test_a_corpus_of_copies_trains_on_its_other_texts_too(spark):
    rng = random.Random(9)
    rows = [(i, "ka ro mi ka", "xa") for i in range(3000)] + [(i, sentence(lang, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), training_documents=100)
    held = [(sentence(lang, rng), lang) for lang in list(SYLLABLES) * 30]
    assert sum(model.predict(text)[0] == lang for text, lang in held) > 80


def _blocks(docs):
    block = F.pmod(F.xxhash64("doc_id"), F.lit(256))
    return [tuple(r) for r in docs.groupBy(block).agg(F.sum(F.octet_length("text") + 8), F.count("text")).collect()]


def test_visible_text():
    page = ("<title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script><!-- no --><p class=\"a>b\">One  <b>two</b>"
            "<br>three &lt;4</p><script>open")
    assert visible_text(page) == "A & B\nOne two\nthree <4"
    assert visible_text(None) == visible_text("") == "" and visible_text("a < b") == "a < b"


def test_text_after_an_empty_or_unclosed_element_is_kept():
    assert visible_text('<p>one</p><svg class="i"/><p>two</p>') == "one\ntwo"
    assert visible_text('<p>one</p><svg a="x>y" /><p>two</p><SVG><title>icon</title></SVG><p>three</p>') == "one\ntwo\nthree"
    assert visible_text("<p>one</p><noscript><p>two</p>") == "one\ntwo"
    assert visible_text("one<script/>two") == visible_text("one<!-- two") == "one"
    assert visible_text("<svg>" * 100_000 + "end") == "end"


def test_archive_records_point_to_their_response(spark):
    # made-up responses
    rows = [("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x", "<p>Hé</p>", 1),
            ("<urn:uuid:2>", None, None, None, None, 2)]
    source = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string, block int")
    got = {(r.refers_to, r.warc_type): r for r in derive_records(source).collect()}
    assert len(got) == 4 and len({r.record_id for r in got.values()}) == 4
    text = got["<urn:uuid:1>", "conversion"]
    assert (text.block, text.content_length) == ("Hé", 3) and "WARC-Refers-To: <urn:uuid:1>\r\n" in text.headers
    meta = got["<urn:uuid:1>", "metadata"]
    assert meta.block.startswith("payload-digest: sha256:") and meta.block.endswith("HTTP/1.1 200 OK\r\nServer: x")
    assert got["<urn:uuid:2>", "conversion"].block == "" and "Target" not in got["<urn:uuid:2>", "metadata"].headers
    assert derive_records(source.limit(0)).count() == 0


def test_sketches_recover_exactly_the_differing_paragraphs(spark):
    rng, rows = random.Random(3), []
    for key in range(60):
        both = [f"p{rng.random()}" for _ in range(rng.choice([0, 1, 5, 200]))]
        sides = ["\n".join([*both, *(f"{s}{rng.random()}" for _ in range(rng.choice([0, 1, 8, 90])))]) for s in "ab"]
        rows.append((key, *sides))
    rows += [(98, None, ""), (99, "same\nsame", "same")]
    pairs = spark.createDataFrame(rows, "key long, x string, y string").select(
        "key", paragraph_digests(F.col("x")).alias("a"), paragraph_digests(F.col("y")).alias("b"),
        fingerprint(paragraph_digests(F.col("x"))).alias("f"), fingerprint(paragraph_digests(F.col("y"))).alias("g")).cache()
    sides = {r.key: (set(r.a), set(r.b), r.f == r.g) for r in pairs.collect()}
    found = {r.key: r.found for r in differing_digests(pairs).collect()}
    near = {r.key: r.likeness for r in likeness(pairs).collect()}
    for key, (a, b, same) in sides.items():
        assert sorted(found.get(key, [])) == sorted(a ^ b)
        assert near[key] == (len(a & b) / len(a | b) if a | b else 1.0)
        assert same == (a == b)


def test_sketches_of_repeated_keys_digests_and_no_rows(spark):
    pairs = spark.createDataFrame([(1, [5, 5, 6], [6]), (1, [5, 6], [6]), (1, None, [7, 7]), (2, None, None)],
                                  "key long, a array<bigint>, b array<bigint>")
    assert sorted((r.key, r.found) for r in differing_digests(pairs).collect()) == [(1, [5]), (1, [5]), (1, [7]), (2, [])]
    assert sorted(r.likeness for r in likeness(pairs).collect()) == [0.0, 0.5, 0.5, 1.0]
    assert likeness(pairs.limit(0)).count() == differing_digests(pairs.limit(0)).count() == 0


def test_a_change_inside_a_long_line_leaves_the_rest_alike(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    sentences = [" ".join(words[i:i + 10]) + "." for i in range(0, 2000, 10)]
    rows = [(0, " ".join(sentences), " ".join([*sentences[:100], "One more.", *sentences[100:]])),
            (1, " ".join(words), " ".join([*words[:1000], "more", *words[1000:]])),
            (2, "x" * 5000, "x" * 5000 + "y")]
    pairs = spark.createDataFrame(rows, "key long, x string, y string").select(
        "key", paragraph_digests(F.col("x")).alias("a"), paragraph_digests(F.col("y")).alias("b"))
    near = {r.key: r.likeness for r in likeness(pairs).collect()}
    assert near[0] == 200 / 201 and 0.9 < near[1] < 1 and near[2] == 0.5
