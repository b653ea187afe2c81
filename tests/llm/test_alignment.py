"""Alignment against sets of common end offsets, with the tokenizer libraries' own ids."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demand_analytics.llm import alignment, queries
from demand_analytics.llm.byte_bpe import byte_characters

# Made up for the test.
TEXTS = [None, "", " ", "Don't stop  now\n\n\tplease ", "État déjà-vu 日本語 🎉", "a▁b", "<s> <|endoftext|></s><0x41>",
         "unbelievably misaligned tokenizations " * 400, "x" * 20_000, "\x00\x01", "Don't stop  now\n\n\tplease "]


@given(st.lists(st.integers(1, 60), min_size=1, max_size=40), st.lists(st.integers(1, 60), max_size=40))
def test_common_ends_are_all_found(a, b):
    a = sorted(set(a))
    b = sorted({x for x in b if x < a[-1]} | {a[-1]})
    in_a, in_b = alignment.common_ends(a, b)
    assert [a[i] for i in in_a] == [b[j] for j in in_b] == sorted(set(a) & set(b))


def test_long_stretches_at_changing_shifts():
    a = list(range(1, 5000))
    b = [x for x in a if x % 777]
    in_a, in_b = alignment.common_ends(a, b)
    assert [a[i] for i in in_a] == [b[j] for j in in_b] == b


def expected(docs: dict) -> dict:
    """By document id, from the libraries' ids and plain sets."""
    a = Tokenizer.from_file(queries.vocabulary_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary_path("piece_bpe_32k.model"))
    chars = {chr(c): i for i, c in enumerate(byte_characters())}
    groups = {}
    for key, text in docs.items():
        groups[key] = []
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        raw = [[bytes(map(chars.__getitem__, a.id_to_token(i))) for i in ids[0]],
               [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in ((i, b.id_to_piece(i)) for i in ids[1])]]
        if not text or any(b"".join(r) != (" " + text).encode() for r in raw):
            continue
        ends = [[sum(map(len, r[:i + 1])) for i in range(len(r))] for r in raw] if len(text) < 1000 else None
        if ends is None:
            ends = []
            for r in raw:
                at, own = 0, []
                for token in r:
                    at += len(token)
                    own.append(at)
                ends.append(own)
        both, start = sorted(set(ends[0]) & set(ends[1])), [0, 0]
        for end in both:
            upto = [e.index(end, s) + 1 for e, s in zip(ends, start)]
            groups[key].append(tuple(x[s:u] for x, s, u in zip(ids, start, upto)))
            start = upto
    counts = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    out = {}
    for key, own in groups.items():
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join("|".join(",".join(map(str, x)) for x in group) for group in own)
        out[key] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
                    sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                    sha256(text.encode()).hexdigest() if text else "")
    return out


@pytest.mark.parametrize("rows", ["texts", "odd", "none"])
def test_query_agrees_with_plain_sets(spark, odd, tmp_path, rows):
    if rows == "odd":
        folder = odd
    else:
        made = [(i, text, "more") for i, text in enumerate(TEXTS)] if rows == "texts" else []
        folder = str(tmp_path)
        spark.createDataFrame(made, "doc_id int, text string, n_a string").write.parquet(f"{folder}/documents.parquet")
    docs = [(i, r.doc_id, r.text) for i, r in enumerate(queries.table(spark, folder, "documents").collect())]
    known = expected({i: text for i, _, text in docs})
    out = queries.tokenizer_agreement(spark, folder).collect()
    assert Counter(map(tuple, out)) == Counter((doc_id, *known[i]) for i, doc_id, _ in docs)
