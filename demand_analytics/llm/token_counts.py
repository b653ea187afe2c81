"""Token counts of texts under a unigram vocabulary, with scores shared in a trie.

The best segmentation of a pre-token ends with some piece, before which stands the best
segmentation of a shorter prefix. A task therefore keeps its distinct pre-tokens in a
trie: each node is a prefix, whose best forward score and number of tokens are computed
once for all pre-tokens that begin with it. The node where a pre-token ends holds its
count, and a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from demand_analytics.llm.byte_bpe import SPLIT_PATTERN
from demand_analytics.llm.texts import by_blocks

#: Prefixes after which a task starts a new trie.
TRIE_NODES = 1_000_000


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities for a vocabulary known by rank alone: in proportion to 1 / (rank + 1)."""
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


class Trie:
    """Prefixes of pre-tokens with their best score and its fewest tokens."""

    def __init__(self, scores: dict[bytes, float]):
        #: The score of each piece, and null for other ends of pieces: a longer piece may follow.
        self.ends: dict[bytes, float | None] = {piece[i:]: None for piece in scores for i in range(len(piece))}
        self.ends.update(scores)
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, word: bytes) -> int:
        """Insert a pre-token and return the number of tokens of its best segmentation."""
        node, path, ends = 0, [0], self.ends
        for end, byte in enumerate(word, 1):
            key = node << 8 | byte
            node = self.children.get(key, -1)
            if node < 0:
                best, tokens = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = ends.get(word[start:end], 0)
                    if score is None:
                        continue
                    if score == 0:  # no piece ends like this
                        break
                    before = path[start]
                    score += self.best[before]
                    if score > best or score == best and self.tokens[before] < tokens - 1:
                        best, tokens = score, self.tokens[before] + 1
                self.children[key] = node = len(self.best)
                self.best.append(best)
                self.tokens.append(tokens)
            path.append(node)
        return self.tokens[node]


class _Counts(dict):
    """Terminal counts of the pre-tokens seen so far."""

    def __init__(self, trie: Trie):
        super().__init__()
        self.trie = trie

    def __missing__(self, word: str) -> int:
        if len(self.trie.best) > TRIE_NODES:
            self.trie.clear()
            self.clear()
        self[word] = found = self.trie.count(word.encode("utf-8"))
        return found


def counter(scores: dict[bytes, float], pattern: str = SPLIT_PATTERN):
    """A column function from text to its number of tokens; null and empty texts have none.

    ``scores`` are log probabilities of pieces, all below 0, and must hold every single byte.
    """
    if any(bytes([b]) not in scores for b in range(256)):
        raise ValueError("every single byte must have a score")

    @F.arrow_udf("long")
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        split = regex.compile(pattern).findall
        known = _Counts(Trie(scores))
        for batch in texts:
            yield by_blocks(lambda block: [sum(map(known.__getitem__, split(t))) if t else 0 for t in block],
                            batch, pa.int64())

    return compute
