"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens (a word with its leading space, a number, a run of signs) are
themselves vocabulary entries.  Which of them encode alone as exactly one
token is proved once, with the tokenizer itself, before the job starts; those
pre-tokens are then counted by a table lookup and only the rest is merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The split rule of byte-level BPE vocabularies.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Merged pre-tokens that a Python worker gathers before it forgets those not
# used since the last time, and the longest it remembers in characters.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64
# Long texts are encoded in pieces of about so many characters.
PIECE_CHARS = 200_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@cache
def _basic_pattern() -> re.Pattern:
    """``PRETOKEN`` for texts of the Basic Multilingual Plane, with the classes
    spelled out: the standard library searches such sets faster."""
    plane = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    letters, numbers, spaces = ("".join(f"{run[0]}-{run[-1]}" for run in regex.findall(kind, plane))
                                for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


class _TokenIds(dict):
    """Ids by pre-token: the proved whole tokens, and the others as they get merged."""

    def __init__(self, whole: dict[str, bytes], merge: Callable[[str], bytes]):
        super().__init__(whole)
        self.whole, self.merge = whole, merge
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.merge(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= len(self.whole) + REMEMBERED:
                self.older = dict(self)
                self.clear()
                self.update(self.whole)
            self[word] = ids
        return ids


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable
    Latin-1 bytes stand for themselves, the others are numbered from 256."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings that the tokenizer encodes alone as one token."""
    byte_of = {c: b for b, c in enumerate(_byte_letters())}
    proved = {}
    for entry, number in tokenizer.get_vocab(with_added_tokens=False).items():
        if not all(c in byte_of for c in entry):
            continue
        try:
            text = bytes(byte_of[c] for c in entry).decode()
        except UnicodeDecodeError:
            continue
        merged = tokenizer.model.tokenize(entry)
        if len(merged) == 1 and merged[0].id == number:
            proved[text] = number
    return proved


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer and its proved whole tokens (a few MB, fixed by
    the vocabulary).  Only byte-level BPE files are accepted."""
    with open(tokenizer_path(path), encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(f.read())
    kind, split = type(tokenizer.model).__name__, type(tokenizer.pre_tokenizer).__name__
    special = tokenizer.get_added_tokens_decoder()
    if kind != "BPE" or split != "ByteLevel" or tokenizer.normalizer is not None or any(
            t.single_word or t.lstrip or t.rstrip or t.normalized for t in special.values()):
        raise ValueError("token counts need a byte-level BPE vocabulary without a normalizer")
    return spark.sparkContext.broadcast({
        "tokenizer": tokenizer,
        "special": {t.content: number for number, t in special.items()},
        "whole": {text: number.to_bytes(4, "little") for text, number in whole_tokens(tokenizer).items()},
        "known_characters": {},
    })


class Encoder:
    """Encodes texts with the shared vocabulary, exactly as the tokenizer does.

    What a worker has merged or checked stays in the shared dictionaries, so
    later tasks of the same worker reuse it.
    """

    def __init__(self, shared: dict):
        self.tokenizer, self.special = shared["tokenizer"], shared["special"]
        self.known = shared["known_characters"]
        self.pattern, self.basic = regex.compile(PRETOKEN), _basic_pattern()
        self.letters = dict(enumerate(_byte_letters()))
        if "found" not in shared:
            shared["found"] = _TokenIds(shared["whole"], self._merge)
        self.found = shared["found"]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def ids(self, text: str) -> bytes:
        """The token ids as little-endian 32-bit integers."""
        return b"".join(self._parts(text))

    def count(self, text: str) -> int:
        return sum(map(len, self._parts(text))) // 4

    def _parts(self, text: str) -> Iterator[bytes]:
        special = self.split_special and any(s in text for s in self.special)
        for k, part in enumerate(self.split_special.split(text) if special else [text]):
            if k % 2:
                yield self.special[part].to_bytes(4, "little")
            else:
                for piece in pieces(part):
                    yield self._piece(piece)

    def _piece(self, text: str) -> bytes:
        pattern = self.basic
        if not text.isascii():
            characters = set(text)
            if not all(map(self._same_class, characters)):
                encoded = self.tokenizer.encode(text, add_special_tokens=False)
                return b"".join(i.to_bytes(4, "little") for i in encoded.ids)
            if max(characters) > "\uffff":
                pattern = self.pattern
        return b"".join(map(self.found.__getitem__, pattern.findall(text)))

    def _merge(self, word: str) -> bytes:
        entry = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(entry)])

    def _same_class(self, char: str) -> bool:
        """Whether the tokenizer's Unicode tables class ``char`` as ours do."""
        same = self.known.get(char)
        if same is None:
            probe = f"x{char}1{char}!{char}"
            theirs = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            same = self.known[char] = theirs == [m.span() for m in self.pattern.finditer(probe)]
        return same


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where a pre-token always ends: between a letter and a
    single space with a letter behind it.  A text without such a place stays whole."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


_CUT = regex.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def token_count(text: Column, vocabulary: Broadcast) -> Column:
    """Tokens of ``text`` without begin, end or padding tokens; null counts as empty."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            yield pd.Series([encoder.count(t) if t else 0 for t in texts], dtype="int64")

    return F.pandas_udf(count, "bigint")(text)


def count_tokens(docs: DataFrame, vocabulary: Broadcast | None = None, limit: int = 512,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit``.

    A null or empty text has zero bytes and tokens.  Repeated rows and null
    keys are kept as they come; other columns are ignored.
    """
    vocabulary = vocabulary or share_vocabulary(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(
        F.col(key), F.octet_length(whole).cast("bigint").alias("n_bytes"),
        token_count(whole, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
