"""Whole-text token ids from a byte-level byte-pair tokenizer file (``tokenizers`` JSON)."""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array

import regex
from tiktoken import Encoding

END_ID = 0  # closes each document in token streams
REMEMBERED = 400_000  # words per Python worker, about 100 MB

# The split of tokenizers that name none of their own.
DEFAULT_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word with the one space before it, or the spaces between such words.
SPACED_WORDS = re.compile(rb"[ \t-\r]?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]")
WIDE_SPACES = re.compile("[\x85\xa0  -     　]")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _steps(part: dict | None, name: str) -> list[dict]:
    return [] if not part else part[name] if part["type"] == "Sequence" else [part]


def byte_level_encoding(spec: dict) -> Encoding | None:
    """A fast encoder for whole texts without special tokens, from the contents of a tokenizer file.

    None unless the file is a plain byte-level vocabulary (no normalizer and
    no split of its own) whose ids rise with the order of merges.
    """
    steps, model = _steps(spec["pre_tokenizer"], "pretokenizers"), spec["model"]
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in model["merges"]]
    if spec["normalizer"] or [s["type"] for s in steps] != ["ByteLevel"] or model.get("end_of_word_suffix") or merged != sorted(merged):
        return None
    special, of_symbol = {t["content"] for t in spec["added_tokens"]}, {s: b for b, s in byte_symbols().items()}
    ranks = {bytes(map(of_symbol.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    return Encoding("text", pat_str=DEFAULT_SPLIT, mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Ids of the words met so far, as little-endian unsigned 32-bit integers; starts again when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = array("I", self.encode(word.decode())).tobytes()
        return ids


class TextEncoder:
    """Gives the ids that the ``tokenizers`` library gives without added special tokens.

    Plain byte-level tokenizers encode whole texts at once.  The others split a
    text at white space before they merge symbols, so a word has the same ids
    wherever it stands.  Each different word is merged once, by the library's
    model; a text is then the ids of its words.
    Special tokens in a text get their own ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        steps = {s["type"] for s in _steps(spec["normalizer"], "normalizers")}
        self.compose, self.lower = "NFC" in steps, "Lowercase" in steps
        named = [s["pattern"]["Regex"] for s in _steps(spec["pre_tokenizer"], "pretokenizers") if s["type"] == "Split"]
        # Python's \s has four control characters too many
        self.pieces = regex.compile((named or [DEFAULT_SPLIT])[0].replace(r"\s", r"\p{White_Space}")
                                    .replace(r"\S", r"\P{White_Space}"))
        # tokenizers with a split of their own select words and drop white space; the others keep it before the word
        self.split = bytes.split if named else SPACED_WORDS.findall
        self.lead = "" if named else " "
        self.symbols = byte_symbols()
        self.words = WordIds(self.piece_ids)
        self.whole = byte_level_encoding(spec)
        self.load_merges(path, spec)

    def load_merges(self, path: str, spec: dict) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path).model

    def merge(self, symbols: str) -> list[int]:
        """Ids of one piece, given as byte symbols."""
        return [t.id for t in self.model.tokenize(symbols)]

    def piece_ids(self, text: str) -> list[int]:
        """Ids of a text without special tokens."""
        if self.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lower:  # letter by letter where it matters: a final sigma stays an ordinary one
            text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        ids: list[int] = []
        for piece in (text,) if text.removeprefix(self.lead).isalpha() else self.pieces.findall(text):
            if piece.isascii() and piece.isprintable():  # these bytes stand for themselves, but for the space
                ids += self.merge(piece.replace(" ", self.symbols[32]))
            else:
                ids += self.merge(piece.encode().decode("latin-1").translate(self.symbols))
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if any(map(text.__contains__, self.special)):
            ids, at = [], 0
            for special in self.specials.finditer(text):
                ids += [*self.piece_ids(text[at:special.start()]), self.special[special[0]]]
                at = special.end()
            return array("I", ids + self.piece_ids(text[at:])).tobytes()
        if self.whole:
            return array("I", self.whole.encode_ordinary(text)).tobytes()
        if not text.isascii() and WIDE_SPACES.search(text):
            return array("I", self.piece_ids(text)).tobytes()
        return b"".join(map(self.words.__getitem__, self.split(text.encode())))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path)
