"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority over the hashes of its word shingles.
Two documents link when their fingerprints differ in at most ``radius`` bits. Copies share
a fingerprint, so only distinct fingerprints are compared. To find all links without
comparing everything, the 64 bits are cut into ``radius + 2`` pieces: two linked
fingerprints agree on at least two pieces, so each pair of pieces defines shards within
which every link lies. Each shard is searched with a BK-tree, whose children are keyed by
their Hamming distance to the parent; a search follows only the edges within the radius.
The trees travel to the tasks with the shuffle, as their number has no bound that would
allow a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_analytics.llm.components import components
from demand_analytics.llm.texts import by_blocks, numbered, stored

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42

#: Rows of complete shards that a task searches together, and (query, node) pairs it holds at once.
FOREST_ROWS, FRONTIER = 200_000, 2_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority fingerprint of one text; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = sum(np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
                 for part in np.split(hashes, range(65_536, len(hashes), 65_536)))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A column function from text to fingerprint, as a signed long."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return by_blocks(lambda block: [fingerprint(t, shingle_words) for t in block], texts, pa.int64())

    return compute


def bk_forest(shard: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree for each shard, built level by level for all shards at once.

    Rows of a shard are adjacent and its first row is the root. Returns the root of each
    row, and the edges as sorted keys ``parent * 65 + distance`` with their child rows.
    """
    first = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
    root = np.repeat(first, np.diff(np.append(first, len(shard))))
    waiting = np.flatnonzero(root != np.arange(len(shard)))
    holder, keys, children = root[waiting], [], []
    while len(waiting):
        edge = holder * 65 + np.bitwise_count(prints[waiting] ^ prints[holder])
        key, at, group = np.unique(edge, return_index=True, return_inverse=True)
        child = waiting[at]
        keys.append(key)
        children.append(child)
        holder = child[group]
        rest = holder != waiting
        waiting, holder = waiting[rest], holder[rest]
    if not keys:
        return root, np.empty(0, "i8"), np.empty(0, "i8")
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return root, key[order], child[order]


def forest_links(shard: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within ``radius`` that connect all rows of a shard that links connect.

    Everything below an edge of at most ``radius`` is linked to the edge's parent already.
    A search that links to the parent therefore skips those edges, which keeps large
    groups of near copies from being compared pair by pair.
    """
    root, keys, children = bk_forest(shard, prints)
    found = []
    todo = [(np.arange(len(prints)), root)]
    while todo:
        query, node = todo.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        distance = np.bitwise_count(prints[query] ^ prints[node]).astype("i8")
        near = distance <= radius
        linked = near & (query != node)
        found.append((query[linked], node[linked]))
        low = np.where(near, radius + 1, distance - radius)
        start = np.searchsorted(keys, node * 65 + low)
        count = np.maximum(np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), "right") - start, 0)
        if total := int(count.sum()):
            offset = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
            todo.append((np.repeat(query, count), children[np.repeat(start, count) + offset]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected with."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def _link_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Search the sorted shards of a partition, as many complete ones at a time as fit."""

    def search(rows: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((rows[3], rows[1], rows[0]))
        pieces, bits, prints, ids = rows[:, order]
        new = np.concatenate(([True], (pieces[1:] != pieces[:-1]) | (bits[1:] != bits[:-1])))
        label = _least_labels(len(ids), *forest_links(np.cumsum(new), prints.view("u8"), radius))
        linked = label != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["node", "parent"])

    held = np.empty((4, 0), "i8")
    for batch in batches:
        held = np.concatenate((held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])), axis=1)
        if held.shape[1] >= FOREST_ROWS:
            end = np.flatnonzero((held[:2, :-1] != held[:2, 1:]).any(axis=0))
            if len(end):
                yield search(held[:, :end[-1] + 1])
                held = held[:, end[-1] + 1:]
    if held.shape[1]:
        yield search(held)


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Components of distinct fingerprints.

    ``prints`` holds one row ``(fingerprint, doc_id)`` for each distinct fingerprint.
    Returns ``(node, root)``: for each doc_id that is not the smallest of its component,
    the smallest.
    """
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    pieces = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(pieces, 2)]
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("pieces"),
                 F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits"))
        for i, m in enumerate(masks)]))
    rows = prints.select(shards.alias("shard"), "fingerprint", "doc_id").select("shard.*", "fingerprint", "doc_id")
    links = (rows.repartition("pieces", "bits").sortWithinPartitions("pieces", "bits")
             .mapInArrow(lambda batches: _link_shards(batches, radius), "node long, parent long"))
    return components(links)


def near_duplicates(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``component_id``, the smallest doc_id reachable over links, to fingerprinted rows.

    ``prints`` is a stored table with ``doc_id`` and ``fingerprint``; its other columns
    stay. Documents without words share the fingerprint 0 and link like any others. Rows
    without a doc_id create no links: they get the component of the identified documents
    with their fingerprint, or null.
    """
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
                      "fingerprints")
    roots = link_fingerprints(distinct, radius)
    groups = stored(distinct.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "doc_id").alias("component_id")), "components")
    return prints.drop("component_id").join(groups, "fingerprint", "left")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents of a stored table without their near duplicates.

    The document with the smallest doc_id of each component stays; of repeated rows with
    that id, the first. A row without a doc_id stays unless an identified document has its
    fingerprint.
    """
    rows = numbered(docs)
    prints = stored(numbered(rows, "doc_id", "text").select(
        "_row", "doc_id", fingerprints(shingle_words)("text").alias("fingerprint")), "fingerprints")
    grouped = near_duplicates(prints, radius)
    kept = grouped.where("doc_id = component_id").groupBy("component_id").agg(F.min("_row").alias("_row")).select(
        "_row").union(grouped.where("component_id is null").select("_row"))
    return rows.join(kept, "_row", "left_semi").select("_doc.*")
