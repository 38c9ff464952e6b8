"""Derived web-archive records: metadata and plain text of archived responses.

Each response gives two WARC records that point back to it.  The metadata
record keeps its source headers and payload digest; the conversion record
holds the visible text of the page.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

HIDDEN = re.compile(r"""<!--|<(script|style)\b|<(template|noscript|svg)\b(?>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^<>]*+>|)""", re.I)
ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "svg")}
ENDS[""] = re.compile("-->")
BLOCKS = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|pre|blockquote|"
                    r"main|aside|hr|dd|dt|dl|form)\b", re.I)
TAGS = re.compile(r"""<[a-z/!?](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|<[a-z/!?][^<>]*+>""", re.I)
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")


def without_hidden(page: str) -> str:
    """A page without comments and elements that show no text.

    Comments, scripts and styles that never close run to the end of the page.
    Of other elements that never close, and of an empty ``<svg/>``, only the tag is hidden.
    """
    kept, at, look, endless = [], 0, 0, set()
    while start := HIDDEN.search(page, look):
        name, look = (start[1] or start[2] or "").lower(), start.end()
        if name in endless or name == "svg" and start[0].endswith("/>"):
            continue
        end = ENDS[name].search(page, look)
        if end is None and start[2]:
            endless.add(name)  # later ones have no end either
            continue
        kept += [page[at:start.start()], " "]
        at = look = end.end() if end else len(page)
    return "".join([*kept, page[at:]])


def visible_text(page: str | None) -> str:
    """Text of an HTML page, a line per block element; empty for a null page."""
    text = TAGS.sub(lambda tag: "\n" if BLOCKS.match(tag[0]) else "", without_hidden(page or ""))
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(text))).strip()


@F.arrow_udf(StringType())
def page_text(pages: pa.Array) -> pa.Array:
    return pa.array([visible_text(p.as_py()) for p in pages], pa.string())


def digest(block: Column) -> Column:
    """Labelled SHA-256 of a block in UTF-8; a null counts as empty."""
    return F.concat(F.lit("sha256:"), F.sha2(F.coalesce(block, F.lit("")).cast("binary"), 256))


def record_id(*parts: Column) -> Column:
    """A record id that is the same whenever the same record is derived again."""
    h = F.md5(F.concat_ws("\n", *parts))
    return F.format_string("<urn:uuid:%s-%s-%s-%s-%s>", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))


def derive_records(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text),
    ``http_headers`` (text) and ``payload`` (HTML); other columns are ignored.
    Gives ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``block_digest``, ``content_length``, ``headers`` (the WARC header lines)
    and ``block``.  Missing values leave their header line out; a missing page
    gives an empty text.  Repeated responses give repeated records.
    """
    facts = responses.select("record_id", "target_uri", "date", "http_headers", page_text("payload").alias("text"),
                             digest(F.col("payload")).alias("payload_digest"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)  # null without a value, which concat_ws skips

    source = F.concat_ws("\r\n", line("payload-digest", F.col("payload_digest")), F.trim("http_headers"))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("kind"), source.alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("kind"), F.col("text").alias("block")))
    made = facts.select("*", F.inline(kinds)).withColumns({
        "refers_to": F.col("record_id"), "block_digest": digest(F.col("block")),
        "content_length": F.octet_length("block").cast("long")})
    made = made.withColumn("record_id", record_id(F.col("warc_type"), F.col("refers_to"), F.col("target_uri"), F.col("date"), F.col("payload_digest")))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.col("warc_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Date", F.col("date")), line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("kind")), line("Content-Length", F.col("content_length").cast("string")))
    return made.select("warc_type", "record_id", "refers_to", "target_uri", "block_digest", "content_length",
                       headers.alias("headers"), "block")
