"""Document fingerprints that tell which paragraphs differ.

Paragraphs are cut at sentence ends and stay of bounded length, so a change
costs only the piece it is in, also in a text on one line.

A fingerprint is an invertible Bloom lookup table of the pieces' digests.  Each
digest is added to three cells; a cell keeps the number, the XOR of its
digests and the XOR of their checks.  Subtracting the tables of two versions
cancels what they share.  Cells with one digest left give it away, and taking
those out of their other cells frees more (peeling).  If that gets stuck, the
tables were too small for the difference and are built again twice as large.

Digests are dealt to parts of about equal size, each with its own tables that
hold two unrelated texts' digests, so the work grows with the texts' length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import settled

FINGERPRINT_CELLS = 12
FIRST_CELLS = 36  # enough for all digests of most parts
MOST_CELLS = 3 << 12
SENTENCE_END = r"\n|(?<=[.!?…])[^\S\n]+|(?<=[。！？])"
LONGEST = 1000  # characters of a piece
WORDS = 16  # of a piece of a longer sentence, on average
PART = 16  # digests of both versions in one part, about
PEELINGS = 24  # after which tables count as stuck


def _cut(sentence: Column) -> Column:
    """Pieces of a long sentence.  It is cut after words chosen by their hash, so cuts away from a change stay."""
    words = F.transform(F.split(sentence, " "), lambda w: F.when(
        F.pmod(F.xxhash64(w), F.lit(WORDS)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.regexp_extract_all(F.array_join(words, " "), F.lit(f".{{1,{LONGEST}}}"), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """Digests of the different pieces of a text's lines, which end with a sentence; none for a null."""
    sentences = F.filter(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), lambda s: s != "")
    digests = F.transform(sentences, lambda s: F.when(F.length(s) <= LONGEST, F.array(F.xxhash64(s))).otherwise(
        F.transform(_cut(s), lambda p: F.xxhash64(p))))
    return F.array_sort(F.array_distinct(F.flatten(digests)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1))


def _bits(digest: Column, field: int) -> Column:
    """One of four independent numbers in a digest."""
    return F.shiftrightunsigned(digest, 16 * field).bitwiseAND(0xFFFF)


def _item(digest: Column, cells: int, n: Column) -> Column:
    """A digest as it is added to cells: with its cell in each third of the table."""
    third = cells // 3
    at = [(_bits(digest, t + 1) % third).cast("int") for t in range(3)]
    return F.struct(n.alias("n"), digest.alias("digest"), _check(digest).alias("check"), *[a.alias(f"c{t}") for t, a in enumerate(at)])


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.alias("digest"), check.alias("check"))


def _added(cell: Column, items: Column, holds: Callable[[Column], Column]) -> Column:
    """``cell`` with the items that it holds; adding with the opposite number takes out."""
    return F.aggregate(F.filter(items, holds), cell, lambda c, x: _cell(
        c["n"] + x["n"], c["digest"].bitwiseXOR(x["digest"]), c["check"].bitwiseXOR(x["check"])))


def _with_items(table: Column, items: Column, cells: int) -> Column:
    """``table`` with items added to their cell in each third."""
    def part(t: int) -> Column:
        return F.transform(F.slice(table, t * (cells // 3) + 1, cells // 3), lambda cell, i: _added(
            cell, items, lambda x: x[f"c{t}"] == i))
    return F.concat(*map(part, range(3)))


def sketch(digests: Column, cells: int) -> Column:
    """Table of ``cells`` cells (a multiple of three) over an array of different digests."""
    table = F.array_repeat(_cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long")), cells)
    return _let(F.transform(digests, lambda d: _item(d, cells, F.lit(1))), lambda items: _with_items(table, items, cells))


def subtract(a: Column, b: Column) -> Column:
    """What table ``a`` holds beyond ``b`` (positive) and ``b`` beyond ``a`` (negative)."""
    return F.zip_with(a, b, lambda x, y: _cell(x["n"] - y["n"], x["digest"].bitwiseXOR(y["digest"]), x["check"].bitwiseXOR(y["check"])))


def peel(table: Column, cells: int) -> Column:
    """The digests ``found`` in a table, and whether they are ``all`` that it holds."""
    def alone(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (cell["check"] == _check(cell["digest"]))

    def step(state: Column, _: Column) -> Column:
        items = F.array_distinct(F.transform(F.filter(state["table"], alone), lambda c: _item(c["digest"], cells, -c["n"])))
        taken = _let(items, lambda items: F.when(F.size(items) == 0, _state(state["table"], state["found"], F.lit(False))).otherwise(_state(
            _with_items(state["table"], items, cells), F.concat(state["found"], F.transform(items, lambda x: x["digest"])), F.lit(True))))
        return F.when(state["open"], taken).otherwise(state)

    def _state(table: Column, found: Column, open_: Column) -> Column:
        return F.struct(table.alias("table"), found.alias("found"), open_.alias("open"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELINGS)), _state(table, F.array().cast("array<bigint>"), F.lit(True)), step,
                       lambda state: F.struct(state["found"].alias("found"), F.forall(
                           state["table"], lambda c: (c["n"] == 0) & (c["digest"] == 0)).alias("all")))


def fingerprint(digests: Column) -> Column:
    """The table of ``FINGERPRINT_CELLS`` cells as text; equal for equal texts."""
    return F.array_join(F.transform(sketch(digests, FINGERPRINT_CELLS), lambda c: F.concat(
        F.hex(c["n"]), F.lit("."), F.hex(c["digest"]), F.lit("."), F.hex(c["check"]))), "-")


def _parts(a: Column, b: Column) -> Column:
    """Arrays ``a`` and ``b`` dealt by digest to parts, in two steps so that no digest is tried against every part."""
    wide = F.greatest(F.lit(1), F.ceil(F.sqrt((F.size(a) + F.size(b)) / PART))).cast("int")

    def dealt(sides: Column, wide: Column, number: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), wide - 1), lambda i: F.struct(*[
            F.filter(sides[s], lambda d: number(d) == i).alias(s) for s in ("a", "b")]))

    return _let(wide, lambda wide: F.flatten(F.transform(
        dealt(F.struct(a.alias("a"), b.alias("b")), wide, lambda d: _bits(d, 0) % wide),
        lambda part: dealt(part, wide, lambda d: F.floor(_bits(d, 0) / wide) % wide))))


def _tried(part: Column, cells: int) -> Column:
    """A part with the digests ``found`` in only one side, and whether those are ``all``."""
    return _let(peel(subtract(sketch(part["a"], cells), sketch(part["b"], cells)), cells), lambda p: F.struct(
        part["a"].alias("a"), part["b"].alias("b"), p["found"].alias("found"), p["all"].alias("all")))


def _differences(pairs: DataFrame, result: Callable[[Column], Column]) -> DataFrame:
    """``row``, the columns of ``pairs`` but ``a`` and ``b``, and ``results``: ``result`` of the digests found in each part.

    The results of a row may be spread over several rows; only the first has
    the other columns' values and ``total``, the number of digests of both sides.
    """
    none, others = F.array().cast("array<bigint>"), [c for c in pairs.columns if c not in ("a", "b")]
    a, b = (F.array_distinct(F.coalesce(s, none)) for s in ("a", "b"))

    def outcome(parts: Column) -> Column:
        return F.struct(F.transform(F.filter(parts, lambda p: p["all"]), lambda p: result(p["found"])).alias("results"), F.transform(
            F.filter(parts, lambda p: ~p["all"]), lambda p: F.struct(p["a"], p["b"])).alias("stuck"))

    sides = F.struct(a.alias("a"), b.alias("b"))
    first = _let(sides, lambda s: F.struct((F.size(s["a"]) + F.size(s["b"])).alias("total"), _let(F.transform(
        _parts(s["a"], s["b"]), lambda p: _tried(p, FIRST_CELLS)), outcome).alias("o")))
    tried = settled(pairs.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("of"), first.alias("f")).select(
        "row", "of", "f.total", "f.o.results", "f.o.stuck"))
    done, cells = tried.drop("stuck"), FIRST_CELLS
    stuck = tried.select("row", F.explode("stuck").alias("part"))
    while not stuck.isEmpty():
        cells *= 2
        if cells > MOST_CELLS:
            raise RuntimeError("paragraph digests that differ can't be told apart")
        again = settled(stuck.select("row", _let(F.array(_tried(F.col("part"), cells)), outcome).alias("o")).select("row", "o.*"))
        done = done.unionByName(again.select("row", "results"), allowMissingColumns=True)
        stuck = again.select("row", F.explode("stuck").alias("part"))
    return done


def differing_digests(pairs: DataFrame) -> DataFrame:
    """``key`` and ``found``: the digests in only one of the arrays ``a`` and ``b``, one row per row of ``pairs``.

    A missing array counts as empty, and a digest that repeats in an array
    counts once.  Keys may repeat.  An empty table gives no rows.
    """
    found = _differences(pairs.select("key", "a", "b"), lambda f: f)
    return found.groupBy("row").agg(F.first("of", ignorenulls=True).alias("of"), F.flatten(F.flatten(F.collect_list("results"))).alias(
        "found")).select("of.key", "found")


def likeness(pairs: DataFrame) -> DataFrame:
    """``pairs`` without ``a`` and ``b``, plus ``likeness``: shared paragraphs over all of both; 1 if both have none.

    Missing arrays, repeated digests, repeated rows and an empty table as in ``differing_digests``.
    """
    apart = F.sum(F.aggregate("results", F.lit(0), lambda n, r: n + r)).alias("apart")
    found = _differences(pairs, F.size).groupBy("row").agg(
        F.first("of", ignorenulls=True).alias("of"), F.max("total").alias("total"), apart)
    return found.select("of.*", F.when(F.col("total") == 0, 1.0).otherwise(
        (F.col("total") - F.col("apart")) / (F.col("total") + F.col("apart"))).alias("likeness"))
