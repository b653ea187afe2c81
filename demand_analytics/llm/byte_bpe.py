"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings with their merge rank. Every byte maps to one printable
character, so each ranked byte string becomes one sentencepiece piece whose score is its
negative rank; sentencepiece then merges the pair of lowest rank first, the leftmost on
ties, which is byte-level BPE. The model is serialised here from the vocabulary alone:
nothing is trained. Texts are cut into pre-tokens by a split pattern, each pre-token is
encoded separately, and decoding maps ids back to their bytes.

Ids travel as packed little-endian unsigned 32-bit integers in a binary column, the
layout that training loaders read; ``unpack_ids`` turns them into an array.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demand_analytics.llm.texts import by_blocks

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Distinct pre-tokens after which a task starts remembering anew.
CACHED_WORDS = 400_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file of ``base64 rank`` lines.

    The file is a vocabulary of fixed size, so it is read whole.
    """
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as f:
            lines = f.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def byte_characters() -> np.ndarray:
    """One printable character (as a code point) for each of the 256 bytes.

    Printable Latin-1 bytes stand for themselves; the others follow from code point 256.
    """
    code = np.arange(256, dtype="<u4")
    printable = ((code >= 0x21) & (code <= 0x7E)) | ((code >= 0xA1) & (code <= 0xFF) & (code != 0xAD))
    code[~printable] = 256 + np.arange((~printable).sum())
    return code


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def serialize_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model in its protocol-buffer form.

    Piece ``i`` is the byte string of rank ``i``; ranks must run from 0 without gaps.
    The unknown piece follows the last rank and never occurs, as every byte is a piece.
    """
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps or repeats")
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("every single byte must have a rank")
    chars = byte_characters()
    pieces = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        text = chars[np.frombuffer(token, "u1")].tobytes().decode("utf-32-le")
        pieces.append(_message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank)))
    unknown = _message(1, _message(1, b"<unk>") + _number(3, 2))
    trainer = _message(2, _number(3, 2) + _number(40, len(ranks)))
    normalizer = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join(pieces) + unknown + trainer + normalizer


class ByteBpe:
    """Encodes single texts; one is made in each task and remembers what it has encoded."""

    def __init__(self, ranks: dict[bytes, int], model: bytes, pattern: str):
        import regex
        import sentencepiece

        self.split = regex.compile(pattern).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chars = byte_characters().tobytes().decode("utf-32-le")
        # A pre-token that is itself ranked is one id, also where no merges lead to it.
        self.whole = {t: np.uint32(r).tobytes() for t, r in ranks.items()}
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: set[str]) -> None:
        """Remember the ids of pre-tokens that are new."""
        merged = []
        for word in words:
            raw = word.encode("utf-8")
            if raw in self.whole:
                self.known[word] = self.whole[raw]
            else:
                merged.append((word, raw.decode("latin-1").translate(self.chars)))
        encoded = self.pieces.encode([m for _, m in merged], out_type=int, num_threads=1)
        self.known.update((w, np.array(ids, "<u4").tobytes()) for (w, _), ids in zip(merged, encoded))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; new pre-tokens of all the texts are encoded together."""
        split = [self.split(t) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._encode_words(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A column function from text to packed ids; null and empty texts give no ids."""
    model = serialize_model(ranks)

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(ranks, model, pattern)
        for batch in texts:
            yield by_blocks(bpe.encode, batch, pa.binary())

    return encode


def decoder(ranks: dict[bytes, int]):
    """A column function from packed ids to the bytes they stand for; null stays null."""
    tokens = [t for t, _ in sorted(ranks.items(), key=lambda x: x[1])]

    @F.arrow_udf("binary")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in ids:
            yield pa.array((None if x is None else b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist()))
                            for x in (v.as_py() for v in batch)), pa.binary())

    return decode


def token_count(ids: Column) -> Column:
    """Number of ids in a packed column."""
    return F.shiftright(F.octet_length(ids).cast("long"), 2)


@F.arrow_udf(T.ArrayType(T.LongType()))
def unpack_ids(ids: pa.Array) -> pa.Array:
    """The packed ids as an array of numbers."""
    return pa.array((None if x is None else np.frombuffer(x, "<u4") for x in (v.as_py() for v in ids)),
                    pa.list_(pa.int64()))
