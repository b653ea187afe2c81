"""Manifests and proofs against a plain recursive version."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from demand_analytics.llm import merkle, queries


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climbed(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each the siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes, at = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    """By leaf: subroot, root and siblings. Rows are ``(source, order, leaf)``."""
    by_source = {}
    for source, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        by_source.setdefault(source, []).append(leaf)
    trees = {s: climbed(leaves) for s, leaves in by_source.items()}
    root, above = climbed([subroot for subroot, _ in trees.values()])
    return {leaf: (subroot, root, path + top) for (s, (subroot, paths)), top in zip(trees.items(), above)
            for leaf, path in zip(by_source[s], paths)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4, "": 1}, {"é": 730, "z": 2, "b": 28, "a": 2200}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(s, None if i == 1 else i, digest(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    entries = spark.createDataFrame([(*r, r[2] if r[1] != 0 else digest("changed"), "more") for r in rows],
                                    "source string, at int, leaf string, now string, tree string").repartition(5)
    manifest = merkle.build(entries, "source", "at", "leaf")
    known = expected(rows)
    out = merkle.proofs(manifest, "now", ["tree", "now", "at"]).collect()
    assert len(out) == len(rows)
    for r in out:
        subroot, root, path = known[r.leaf]
        assert (r.subroot, manifest.root, r.entry.tree) == (subroot, root, "more")
        assert bytes(r.proof).hex() == "".join(b + a for b, a in path)
        folded = r.entry.now
        for before, after in path:
            folded = digest(before + folded + after)
        assert r.folded == folded and (folded == root) == (r.entry.at != 0)


def test_query_finds_changed_documents(spark, odd):
    docs = queries.table(spark, odd, "documents").collect()

    def leaf(d, text):
        values = [None if v is None else str(v) for v in (d.doc_id, d.source, d.lang, d.n_chars, text)]
        return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    known = expected([(d.source, d.doc_id, leaf(d, d.text)) for d in docs])
    changed = {leaf(d, d.text) for d in docs if crc32(str(d.doc_id).encode()) % 2 == 0 and "\n" in (d.text or "")}
    out = queries.manifest_proofs(spark, odd).collect()
    assert sorted(r.leaf for r in out) == sorted(leaf(d, d.text) for d in docs)
    for r in out:
        subroot, root, path = known[r.leaf]
        assert (r.subroot, r.root) == (subroot, root)
        assert r.verified == (r.folded_root == root) == (r.leaf not in changed)


def test_repeated_rows_and_empty_table(spark):
    leaf = digest("twice")
    rows = spark.createDataFrame([("a", 1, leaf)] * 2, "source string, at int, leaf string")
    manifest = merkle.build(rows, "source", "at", "leaf")
    assert [r.folded for r in merkle.proofs(manifest, "leaf", ["at"]).collect()] == [digest(leaf * 2)] * 2 == [manifest.root] * 2
    none = merkle.build(rows.where("false"), "source", "at", "leaf")
    assert none.root is None and merkle.proofs(none, "leaf", ["at"]).count() == 0
