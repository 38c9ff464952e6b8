"""Finding license texts by diagonal voting.

All word triples of a document are joined to the triples of license templates.
A hit at document position p and template position t votes for the diagonal
p - t.  A phrase stands where one diagonal has all its triples.  Longer notices
may have words added or left out, so neighbouring diagonals are merged first
and a span is a candidate when it has its size and enough of its triples.
Candidates are joined back to their words, since related licenses differ in a
word or two: those words must be the same as in the notice.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import BROADCAST_IDS, settled

GRAM = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NEIGHBOURS = 12  # words that may be added or missing between two matching parts
COVERED = 0.6  # share of a notice's triples that must be there

# Short phrases that name a license, each found only whole.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Characteristic parts of license notices, found with small changes too.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                 "compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                    "International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                    "International License"),
]

# Words that tell related licenses apart, in all their spellings.
TELLING = ["non ?commercial", "share ?alike", "no ?deriv", "lesser|library general", "affero"]


def words_of(text: Column) -> Column:
    """Words of a text, with A-Z in lower case; none for a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per word triple of every template."""
    rows = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        words = re.findall(WORD, text.lower())
        grams = [words[i:i + GRAM] for i in range(len(words) - GRAM + 1)]
        if not grams:
            raise ValueError(f"a template needs at least {GRAM} words: {text!r}")
        rows += [(number, label, number < len(phrases), len(grams), at, *g) for at, g in enumerate(grams)]
    grams = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, grams int, at int, t0 string, t1 string, t2 string")
    return grams.withColumn("hash", F.xxhash64("t0", "t1", "t2"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Places of license texts: ``id``, ``label``, ``phrase``, ``first`` and ``last`` word, ``covered`` share.

    Overlapping templates are reported each.  A null or empty text has none.
    Rows that repeat an id are read as one text's places.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("w")).where(f"size(w) >= {GRAM}")
    rest = F.size("w")
    grams = words.select("id", F.posexplode(F.arrays_zip(
        F.col("w").alias("w0"), F.slice("w", 2, rest).alias("w1"), F.slice("w", 3, rest).alias("w2"))).alias("p", "g"))
    grams = grams.select("id", "p", "g.w0", "g.w1", "g.w2", F.xxhash64("g.w0", "g.w1", "g.w2").alias("hash"))
    templates = F.broadcast(template_grams(docs.sparkSession, phrases, notices))
    hits = grams.join(templates, "hash").where("w0 = t0 and w1 = t1 and w2 = t2")
    # stored, since phrases and notices both read the few hits of a scan over all texts
    diagonals = settled(hits.groupBy(
        "id", "template", "label", "phrase", "grams", (F.col("p") - F.col("at")).alias("diagonal")).agg(
        F.sort_array(F.collect_set("at")).alias("ats")))
    start, end = F.col("diagonal") + F.col("ats")[0], F.col("diagonal") + F.element_at("ats", -1) + GRAM - 1
    whole = diagonals.where("phrase and size(ats) = grams").select(
        "id", "label", "phrase", start.alias("first"), end.alias("last"), F.lit(1.0).alias("covered"))
    spans = verified(notice_spans(diagonals.where("not phrase")), docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                     [text for _, text in [*phrases, *notices]])
    return whole.unionByName(one_per_place(spans).select(whole.columns))


def notice_spans(diagonals: DataFrame) -> DataFrame:
    """Spans that hold enough triples of a notice, each built around one diagonal.

    Triples of neighbouring diagonals are added where they stand in the
    template's order, so the next notice of a list starts a span of its own.
    Each triple of the template counts once.
    """
    near = Window.partitionBy("id", "template").orderBy("diagonal").rangeBetween(-NEIGHBOURS, NEIGHBOURS)

    def added(other: Column) -> Column:
        shift = other["diagonal"] - F.col("diagonal")
        fitting = F.filter(other["ats"], lambda at: ~F.exists("ats", lambda own: own.between(
            F.least(at, at + shift), F.greatest(at, at + shift))))
        return F.transform(fitting, lambda at: F.struct(at.alias("at"), (at + other["diagonal"]).alias("p")))

    own = F.transform("ats", lambda at: F.struct(at.alias("at"), (at + F.col("diagonal")).alias("p")))
    spans = diagonals.withColumn("around", F.collect_list(F.struct("diagonal", "ats")).over(near)).withColumn(
        "held", F.concat(own, F.flatten(F.transform(F.filter("around", lambda o: o["diagonal"] != F.col("diagonal")), added))))
    spans = spans.select("id", "template", "label", "phrase", "grams", F.array_distinct("held.at").alias("ats"),
                         F.array_min("held.p").alias("first"), (F.array_max("held.p") + GRAM - 1).alias("last"))
    # a span much longer than the notice holds its triples by chance
    size = F.col("last") - F.col("first") + 1
    covered = F.size("ats") / F.col("grams") * F.least(F.lit(1.0), (F.col("grams") + GRAM - 1 + NEIGHBOURS) / size)
    missing = (F.col("grams") - 1 - F.array_max("ats")).alias("missing")  # words of the notice after the span
    return spans.select("id", "template", "label", "phrase", "first", "last", missing, covered.alias("covered")).where(
        F.col("covered") >= COVERED)


def verified(spans: DataFrame, docs: DataFrame, templates: list[str]) -> DataFrame:
    """Spans whose telling words are those of their template."""
    spans = settled(spans)
    found = spans.groupBy("id").agg(F.collect_list(F.struct(*[c for c in spans.columns if c != "id"])).alias("spans"))
    if spans.count() <= BROADCAST_IDS:
        found = F.broadcast(found)  # the texts stay where they are

    def read(words: Column) -> Column:
        def text(span: Column) -> Column:
            inside = F.slice(words, span["first"] + 1, span["last"] - span["first"] + 1)
            # a notice that ends in other words than the template may have its telling words there
            after = F.array_join(F.slice(words, span["last"] + 2, span["missing"]), " ")
            return F.concat_ws(" ", F.array_join(inside, " "), F.substring_index(after, "licen", 1))
        return F.transform("spans", lambda span: F.struct(span.alias("span"), text(span).alias("words")))

    # the words are a lambda's argument, so each text is split once and not for each span
    texts = docs.withColumnRenamed("id", "doc").join(found, F.col("doc").eqNullSafe(F.col("id"))).select(
        "id", F.explode(F.transform(F.array(words_of(F.col("text"))), read)[0]).alias("read"))
    told = F.concat(*[F.when(F.col("read.words").rlike(t), F.lit(f"{i} ")).otherwise("") for i, t in enumerate(TELLING)])
    wanted = F.array(*[F.lit("".join(f"{i} " for i, t in enumerate(TELLING) if re.search(t, " ".join(re.findall(WORD, text.lower())))))
                       for text in templates])
    return texts.where(told == F.get(wanted, F.col("read.span.template"))).select("id", "read.span.*")


def one_per_place(spans: DataFrame) -> DataFrame:
    """The best of the overlapping spans of a template."""
    before = Window.partitionBy("id", "template").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    row = Window.partitionBy("id", "template").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("first") > F.max("last").over(before), F.lit(True)).cast("int")
    places = spans.withColumn("apart", apart).withColumn("place", F.sum("apart").over(row))
    best = F.max_by(F.struct("first", "last", "covered"), F.struct("covered", -F.col("first"), "last"))
    return places.groupBy("id", "template", "label", "phrase", "place").agg(best.alias("best")).select(
        "id", "label", "phrase", "best.*")


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its number of words, phrase places and labels.

    ``n_base`` counts phrase places, ``first_word`` and ``last_word`` are the
    smallest and largest start of one (null without any), ``base_labels`` are
    the labels of phrases and ``labels`` those of notices too, and ``score``
    is the best covered share.  Without a label the strings are empty.
    """
    places = find_licenses(docs, id_col, text_col)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    start = F.when(F.col("phrase"), F.col("first"))
    found = places.groupBy("id").agg(
        F.count(start).alias("n_base"), F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"), joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("covered").alias("score"))
    rows = docs.select(F.col(id_col).alias(id_col), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    return rows.join(found, rows[id_col] == found["id"], "left").drop("id").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
