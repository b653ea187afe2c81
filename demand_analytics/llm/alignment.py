"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text's bytes into tokens, and each cut is a growing array of end
offsets. Wherever both arrays hold the same offset, a group of tokens ends on either side.
Most groups are one to one, so the arrays agree over long stretches at a fixed shift between
their indexes. The search compares ever longer slices at the current shift and jumps whole
stretches; where they differ, it walks to the next common end and goes on with the new shift.

Two tokens are linked where their byte ranges end together. The shorter one's bytes then end
the longer one's, so there are at most as many pairs of ids as the tokens of both
vocabularies have suffixes. Counts of pairs thus have a bounded size at any number of texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_analytics.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from demand_analytics.llm.texts import blocks, stored

#: Aligned documents whose links are counted or scored at once.
BLOCK_DOCS = 1000


def stretches(a: Sequence[int], b: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Where both arrays of growing end offsets agree: index in ``a``, index in ``b`` and length of each stretch.

    The last offsets of both are equal. Every agreement ends a group of tokens on either side.
    """
    in_a, in_b, lengths, i, j, n = [], [], [], 0, 0, len(a)
    while i < n:
        first, width = i, 1
        while a[i:i + width] == b[j:j + width] and i < n:  # slices double while they agree
            i, j, width = i + width, j + width, width * 2
        if i >= n:
            in_a.append(first)
            in_b.append(j - i + first)
            lengths.append(n - first)
            break
        while width > 1:  # the first difference lies in this slice
            width //= 2
            if a[i:i + width] == b[j:j + width]:
                i, j = i + width, j + width
        if i > first:
            in_a.append(first)
            in_b.append(j - i + first)
            lengths.append(i - first)
        x, y = a[i], b[j]
        while x != y:  # an irregular group: walk to its common end, which sets the new shift
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        in_a.append(i)
        in_b.append(j)
        lengths.append(1)
        i, j = i + 1, j + 1
    return in_a, in_b, lengths


def common_ends(a: Sequence[int], b: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens with which each group ends, in ``a`` and in ``b``."""
    in_a, in_b, lengths = (np.array(x, "i8") for x in stretches(a, b))
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(in_a, lengths) + inside, np.repeat(in_b, lengths) + inside


class Tokens(NamedTuple):
    """A tokenizer: ids of each text, which gets a space in front, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]


def packed_as(n_ids: int) -> str:
    """The smallest unsigned integers that hold a vocabulary's ids; packed columns use them."""
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def byte_level_tokens(definition: str, pattern: str = SPLIT_PATTERN) -> Tokens:
    """A byte-level BPE vocabulary of the ``tokenizers`` library, from its JSON text.

    Its ids must be its merge ranks. Strings of special tokens are plain text.
    """
    import tiktoken

    chars = {chr(c): b for b, c in enumerate(byte_characters())}
    ranks = {bytes(map(chars.__getitem__, token)): i for token, i in json.loads(definition)["model"]["vocab"].items()
             if all(c in chars for c in token) and not token.startswith("<|")}
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    known = {i: token for token, i in ranks.items()}
    return Tokens(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts],
                  [known.get(i, b"") for i in range(max(known) + 1)])


def piece_tokens(model: bytes) -> Tokens:
    """A sentencepiece model that puts a space before each text and falls back to bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return Tokens(lambda texts: pieces.encode(texts, num_threads=1),
                  [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("\u2581", " ").encode()
                   for i, name in enumerate(names)])


ALIGNED = "tokens_a binary, tokens_b binary, ends_a binary, ends_b binary"


def _aligned(batches: Iterator[pa.RecordBatch], make_tokens: Callable[[], tuple[Tokens, Tokens]]) -> Iterator[pa.RecordBatch]:
    a, b = make_tokens()
    sizes = [np.fromiter(map(len, t.token_bytes), "i8") for t in (a, b)]
    kinds = [packed_as(len(t.token_bytes)) for t in (a, b)]

    def align(text: str | None, ids_a: list[int], ids_b: list[int]) -> tuple[bytes, ...]:
        raw = b" " + (text or "").encode()
        if not text or any(b"".join(map(t.token_bytes.__getitem__, ids)) != raw for t, ids in ((a, ids_a), (b, ids_b))):
            return (b"",) * 4
        ids = [np.array(x, kind) for x, kind in zip((ids_a, ids_b), kinds)]
        marks = [np.zeros(len(x), bool) for x in ids]
        for ends, last in zip(marks, common_ends(*(np.cumsum(size[x]).tolist() for size, x in zip(sizes, ids)))):
            ends[last] = True
        return *(x.tobytes() for x in ids), *(np.packbits(ends).tobytes() for ends in marks)

    for batch in batches:
        at = 0
        for block in blocks(batch.column("text")):
            texts = [t or "" for t in block]
            rows = [align(*row) for row in zip(block, a.encode(texts), b.encode(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(block)), *(pa.array(x, pa.binary()) for x in zip(*rows))],
                ["doc_id", "tokens_a", "tokens_b", "ends_a", "ends_b"])
            at += len(block)


def aligned(docs: DataFrame, make_tokens: Callable[[], tuple[Tokens, Tokens]]) -> DataFrame:
    """Both tokenizers' ids of every text, with a mark on each token that ends a group.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``make_tokens`` runs in each
    task. Returns a stored table of ``doc_id``, packed ids ``tokens_a`` and ``tokens_b``, and
    ``ends_a`` and ``ends_b`` with one bit for each token. Texts that are null or empty, or that
    either tokenizer doesn't give back byte for byte, have no tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(lambda b: _aligned(b, make_tokens), f"doc_id {kind}, {ALIGNED}"),
                  "aligned")


class _Block(NamedTuple):
    """Some documents' tokens, one after the other, with each document's number of tokens."""

    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    sizes: tuple[np.ndarray, np.ndarray]

    @property
    def links(self) -> np.ndarray:
        """The pair of ids at each common end, as one number."""
        a, b = (ids[ends].astype("i8") for ids, ends in zip(self.ids, self.ends))
        return a << 32 | b


def _blocks(batches: Iterator[pa.RecordBatch], n_ids: tuple[int, int]) -> Iterator[tuple[pa.RecordBatch, _Block]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_DOCS):
            part, found = batch.slice(at, BLOCK_DOCS), []
            for side, n in zip("ab", n_ids):
                ids = [np.frombuffer(x, packed_as(n)) for x in part.column(f"tokens_{side}").to_pylist()]
                bits = [np.unpackbits(np.frombuffer(x, "u1"), count=len(own)).astype(bool)
                        for x, own in zip(part.column(f"ends_{side}").to_pylist(), ids)]
                found.append((np.concatenate(ids), np.concatenate(bits), np.fromiter(map(len, ids), "i8")))
            yield part, _Block(*zip(*found))


def _counted(batches: Iterator[pa.RecordBatch], n_ids: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """How often each pair of ids is linked in a partition."""
    held = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    for _, block in _blocks(batches, n_ids):
        found = pa.array(block.links).value_counts()
        held = pa.concat_tables([held, pa.table({"pair": found.field("values"), "n": found.field("counts")})])
        held = held.group_by("pair").aggregate([("n", "sum")]).rename_columns(["pair", "n"])
    yield from held.combine_chunks().to_batches()


def link_counts(documents: DataFrame, n_ids: tuple[int, int]) -> DataFrame:
    """``token_a``, ``token_b`` and ``n``, the links between them over all documents.

    ``documents`` are ``aligned``, with ``n_ids`` ids in the two vocabularies.
    """
    counts = documents.select("tokens_a", "tokens_b", "ends_a", "ends_b").mapInArrow(
        lambda b: _counted(b, n_ids), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.select(F.shiftright("pair", 32).alias("token_a"), (F.col("pair") % (1 << 32)).alias("token_b"), "n")


def groups_text(block: _Block, names: Sequence[list[bytes]]) -> Iterator[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids.

    ``names`` has the ids behind a semicolon, behind a bar and behind a comma.
    """
    n = len(names[0])
    placed = []
    for side, (ids, ends) in enumerate(zip(block.ids, block.ends)):
        opens = np.concatenate([[True], ends[:-1]])[:len(ids)]
        placed.append((ids + n * np.where(opens, side, 2), np.cumsum(opens) - 1))
    # A group's tokens of the second side follow those of the first.
    merged = np.concatenate([code for code, _ in placed])[
        np.argsort(np.concatenate([2 * group + side for side, (_, group) in enumerate(placed)]), kind="stable")]
    flat = [name for own in names for name in own]
    at = 0
    for size in sum(block.sizes):
        yield b"".join(map(flat.__getitem__, merged[at:at + size].tolist()))[1:]
        at += size


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _summed(batches: Iterator[pa.RecordBatch], n_ids: tuple[int, int], counts) -> Iterator[pa.RecordBatch]:
    pairs, n, best = counts.value
    names = [[b"%c%d" % (mark, i) for i in range(max(n_ids))] for mark in b";|,"]
    for batch, block in _blocks(batches, n_ids):
        found = np.searchsorted(pairs, block.links)
        upto = [np.concatenate([[0], np.cumsum(s)]) for s in block.sizes]
        links = np.concatenate([[0], np.cumsum(block.ends[0])])[upto[0]]  # before each document

        def per_document(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[links])

        digests = [sha256(text).hexdigest() if text else "" for text in groups_text(block, names)]
        columns = (*block.sizes, np.diff(links), np.diff(links), per_document(best[found]), per_document(n[found]), digests)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                         ["doc_id", *(c.split()[0] for c in SUMMARY.split(", "))])


def summary(documents: DataFrame, n_ids: tuple[int, int]) -> DataFrame:
    """How well the tokenizers agree on each aligned document.

    ``n_best`` counts its links whose pair is the most frequent of all with that second token,
    ties included; ``count_sum`` adds up the corpus-wide counts of its links. The counts of pairs
    go to all tasks, as the vocabularies bound their number.
    """
    counts = link_counts(documents, n_ids).toPandas().sort_values(["token_a", "token_b"])
    best = counts.n == counts.groupby("token_b").n.transform("max")
    known = tuple(np.asarray(x, "i8") for x in (counts.token_a * (1 << 32) + counts.token_b, counts.n, best))
    sent = documents.sparkSession.sparkContext.broadcast(known)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(lambda b: _summed(b, n_ids, sent), f"doc_id {kind}, {SUMMARY}")
