"""Power-of-two sequences against the tokenizers library, and that nothing is lost or padded."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from demand_analytics.llm import packing, queries, word_bpe

# Made up for the test.
TEXTS = [None, "", "  ", "Don't stop, NOW...", "État déjà-vu; ÇA va?!\nÀ bientôt .", "İstanbul ΣΑΣ ẞ 日本語 🎉", "été H̱",
         "a<|endoftext|>b <|ENDOFTEXT|>", "\x00\x1cx\x85y\xa0z 12 345", "naïve\tco-op 'll ll", "wörd " * 9000, "x" * 5000, "Don't stop, NOW..."]


@pytest.fixture(scope="module")
def definition():
    with open(queries.vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_encode_as_the_library_does(definition):
    encoded = word_bpe.WordBpe(definition).encode(pa.array(TEXTS))
    library = Tokenizer.from_str(definition)
    for text, ids in zip(TEXTS, encoded, strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [1, 7, 8, 15, 16, 17, 48, 100])
def test_pieces_are_the_binary_digits(n):
    found = packing.pieces(n, largest=16)
    assert sum(found) == n and found == sorted(found, reverse=True)
    assert all(x & (x - 1) == 0 and x <= 16 for x in found)
    assert len([x for x in found if x < 16]) == len({x for x in found if x < 16})


def test_sequences_hold_every_token_once(spark, definition, tmp_path):
    # Repeated ids, a null id and a further column named like a result.
    rows = [(None if i == 4 else i // 2, "other", text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, length string, text string").repartition(3)
    found = packing.sequences(docs, lambda: word_bpe.WordBpe(definition).encode, end_id=2, largest=1024)
    packing.save_buckets(found, str(tmp_path / "buckets"))
    out = spark.read.parquet(str(tmp_path / "buckets")).collect()
    assert len({r.sequence_id for r in out}) == len(out)
    by_number = sorted(out, key=lambda r: r.sequence_id)
    assert [r.length for r in by_number] == sorted(r.length for r in out)
    library, whole = Tokenizer.from_str(definition), {}
    for r in sorted(out, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length
        whole.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, bytes(r.ids)))
    for doc_id, _, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.array(ids, "<u4").tobytes() in b"".join(x for _, x in whole[doc_id, len(ids)])
    assert sum(r.length for r in out) == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)


def test_query_covers_every_document(spark, odd, definition):
    docs = queries.table(spark, odd, "documents").collect()
    out = queries.packed_sequences(spark, odd).collect()
    library = Tokenizer.from_str(definition)
    ids = {d.doc_id: [*library.encode(d.text or "", add_special_tokens=False).ids, 2] for d in docs}
    assert {r.doc_id for r in out} == set(ids)
    for r in out:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.doc_tokens, r.ids_crc32, r.offset) == (len(ids[r.doc_id]), crc32(np.array(own, "<u4").tobytes()), 0)


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.sequences(docs, lambda: word_bpe.WordBpe(definition).encode, end_id=2).count() == 0
