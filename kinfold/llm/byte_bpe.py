"""Byte-level BPE encoding and decoding.

The merge ranks are compiled, as texts need it, into a deterministic
finite-state transducer that reads bytes and emits tokens.  It rests on two
facts about BPE: a text has one encoding in which every two neighbouring tokens
may stand side by side, and whether two tokens may can be read off the merges
that built them.  So the last token is all the state there is, and a step looks
ahead no further than the longest token.  Decoding streams: an incremental
UTF-8 decoder holds back the bytes of a character whose last token has not
arrived.
"""

from __future__ import annotations

import base64
import codecs
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import documents

# How a text is cut before merging: contractions, words, numbers, marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it; Python's own \s also holds the four separator controls.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MAX_STEPS = 400_000  # steps kept
_MAX_CACHED = 150_000  # words, in each of two generations
_DECODED_AT_ONCE = 1 << 16


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids, from a rank file or from the vocabulary of a tokenizer's JSON file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # The file writes printable bytes as themselves and the others as the characters from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
            if token not in special}


def added_tokens(path: str) -> dict[str, int]:
    """Tokens that a tokenizer's JSON file adds to its vocabulary, found in texts before any merging; none in a rank file."""
    if not path.endswith(".json"):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file).get("added_tokens", [])}


def default_vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Transducer:
    """Lazily determinised transducer from bytes to little-endian 32-bit token ids.

    A state is the last token.  Of the tokens that begin the bytes ahead and may
    follow it, a step takes the longest; steps are worked out when first needed.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._longest = ahocorasick.Automaton()
        for token in ranks:
            self._longest.add_word(token.decode("latin-1"), token)
        self._longest.make_automaton()
        # Bytes to look ahead: the longest token by its first two bytes.
        self._reach: dict[bytes, int] = {}
        for token in ranks:
            self._reach[token[:2]] = max(len(token), self._reach.get(token[:2], 1))
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._steps: dict[tuple[bytes, bytes], bytes] = {}

    def _split(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge made ``token``; None for a single byte."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 62))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves[token]

    def _adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves ``left`` and ``right`` unmerged next to each other.

        Takes the merges that built the two tokens back, latest first, and
        looks at the tokens then touching at the seam: had they been allowed
        to merge before the step just undone, the seam would be gone.
        """
        before = 1 << 62
        while True:
            merged = self.ranks.get(left + right)
            if merged is not None and merged < before:
                return False
            halves_left, halves_right = self._split(left), self._split(right)
            if halves_left is None and halves_right is None:
                return True
            if halves_right is None or (halves_left is not None and self.ranks[left] > self.ranks[right]):
                before, left = self.ranks[left], halves_left[1]  # leftmost merges win ties, so the left one must come earlier
            else:
                before, right = self.ranks[right] + 1, halves_right[0]

    def _ahead(self, piece: bytes, at: int) -> bytes:
        """The longest token that begins at a position; empty at the end."""
        size = min(self._reach.get(piece[at:at + 2], 1), len(piece) - at)
        while size and piece[at:at + size] not in self.ranks:
            size -= 1
        return piece[at:at + size]

    def _step(self, last: bytes, ahead: bytes) -> bytes:
        """The longest token that begins ``ahead`` and may follow ``last``; empty if there is none."""
        token = ahead
        while token and not (token in self.ranks and (not last or self._adjacent(last, token))):
            token = token[:-1]
        if len(self._steps) >= _MAX_STEPS:
            self._steps.clear()
        self._steps[last, ahead] = token
        return token

    def encode(self, piece: bytes) -> bytes:
        """Packed token ids of one piece of the split text.

        A prefix has only one encoding.  So a position from which no step leads
        on is never part of the result: the last token is taken back, the next
        shorter one tried, and the position not entered again.
        """
        whole = self._packed.get(piece)
        if whole is not None:
            return whole
        path = [token for _, token in self._longest.iter_long(piece.decode("latin-1"))]
        after = path[1:]
        steps = [*map(self._steps.get, zip(path, after))]
        if steps == after:  # the longest token was right each time
            return b"".join(map(self._packed.__getitem__, path))
        good = next(i for i, (step, token) in enumerate(zip(steps, after)) if step != token)
        path, ahead, closed = path[:good + 1], after[good], set()
        last, at = path[-1], sum(map(len, path))
        while at < len(piece):
            token = self._steps.get((last, ahead))
            if token is None:
                token = self._step(last, ahead)
            if not token:
                closed.add(at)
                ahead = path.pop()
                at -= len(ahead)
                ahead, last = ahead[:-1], path[-1] if path else b""
            elif at + len(token) in closed:
                ahead = token[:-1]
            else:
                path.append(token)
                last, at = token, at + len(token)
                ahead = self._ahead(piece, at)
        return b"".join(map(self._packed.__getitem__, path))


class Encoder:
    """Encodes texts; pieces between single spaces are remembered, since words repeat."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        exact = pattern.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]")
        self._split = regex.compile(exact).findall
        # A space between two other characters always begins a piece, unless white space surrounds it.
        self._uneven = regex.compile(f"[{_SPACE}] (?:[{_SPACE}]|$)").search
        self._transducer = Transducer(ranks)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> bytes:
        return b"".join([self._spaced(p[1:]) if p[0] == " " else self._transducer.encode(p.encode()) for p in self._split(text)])

    def _spaced(self, word: str) -> bytes:
        """Ids of one piece that begins with a space."""
        return self._known.get(word) or self._keep(word, self._older.get(word) or self._transducer.encode(b" " + word.encode()))

    def _keep(self, chunk: str, ids: bytes) -> bytes:
        if len(chunk) < 64:
            if len(self._known) >= _MAX_CACHED:  # words seen again since stay, the others go
                self._older = dict(self._known)
                self._known.clear()
            self._known[chunk] = ids
        return ids

    def _remember(self, chunk: str) -> bytes:
        return self._keep(chunk, self._older.get(chunk) or self._pieces(" " + chunk))

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self._uneven(text):
            return self._pieces(text)
        first, *chunks = text.split(" ")
        known, remember = self._known.get, self._remember
        return self._pieces(first) + b"".join([known(c) or remember(c) for c in chunks])


@lru_cache(maxsize=2)
def shared_encoder(vocabulary: str) -> Encoder:
    """One encoder per worker process, kept between tasks."""
    return Encoder(load_ranks(vocabulary))


@lru_cache(maxsize=2)
def shared_decoder(vocabulary: str) -> StreamDecoder:
    return StreamDecoder(load_ranks(vocabulary))


class StreamDecoder:
    """Turns token ids into text as they arrive."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Text completed by ``ids``; ``final`` ends the stream and replaces an unfinished character."""
        text = self._utf8.decode(b"".join(map(self._bytes.__getitem__, ids)), final)
        if final:
            self._utf8.reset()
        return text

    def decode(self, packed: bytes) -> str:
        """Text of packed ids, read block by block."""
        ids = np.frombuffer(packed, "<u4")
        blocks = [self.feed(ids[at:at + _DECODED_AT_ONCE].tolist()) for at in range(0, len(ids), _DECODED_AT_ONCE)]
        return "".join(blocks) + self.feed((), final=True)


def encode_column(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers; null counts as empty.

    ``vocabulary`` is a path that every executor can open.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(vocabulary)
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return F.pandas_udf(encode, "binary")(text)


def decode_column(ids: Column | str, vocabulary: str) -> Column:
    """The text of packed token ids."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = shared_decoder(vocabulary)
        for packed in batches:
            yield pd.Series([decoder.decode(ids) for ids in packed], dtype=object)

    return F.pandas_udf(decode, "string")(ids)


def round_trip_column(text: Column | str, vocabulary: str) -> Column:
    """Struct of packed token ids and the text decoded from them, made in one pass by one worker."""

    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = shared_encoder(vocabulary), shared_decoder(vocabulary)
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            decoded = [decoder.decode(packed) for packed in ids]
            yield pd.DataFrame({"ids": ids, "text": decoded})

    return F.pandas_udf(both, "ids binary, text string")(text)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    done = documents(spark, folder).select("doc_id", round_trip_column("text", vocabulary or default_vocabulary()).alias("t"))
    return done.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.text", 256).alias("decoded_sha256"))
