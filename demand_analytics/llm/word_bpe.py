"""Token ids of a word-level BPE vocabulary, encoded once for each distinct word.

For vocabularies of the ``tokenizers`` library that ignore case and white space: no token
there crosses white space, so the ids of a text are those of its words in order. Texts in
plain Latin letters are lower-cased and cut into words as Arrow columns, and each new word
goes once to the merge rules. Other texts pass through the library whole.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words after which a task starts remembering anew.
CACHED_WORDS = 1_000_000

#: Characters whose normal form and lower case depend on no neighbour; "<|" may open a special token.
NOT_PLAIN = r"[^\x00-\x7FÀ-ÿ]|<\|"
CLOSING_MARKS = r"([a-zà-öø-ÿ])([.,;:!?]+)(\s|$)"


class WordBpe:
    """Encodes blocks of texts with the tokenizer that ``definition``, its JSON text, describes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core its task
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """The packed ids of one lower-case word."""
        if not word.isalpha():
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for t in self.merge(word if word.isascii() else self.as_bytes(word)[0][0])]).tobytes()

    def _plain(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        apart = pc.replace_substring_regex(pc.utf8_lower(texts), CLOSING_MARKS, r"\1 \2\3")
        words = pc.ascii_split_whitespace(apart)
        coded = words.flatten().dictionary_encode()
        distinct, known = coded.dictionary.to_pylist(), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in distinct:
            if word not in known:
                known[word] = self._word(word)
        ids = [known[word] for word in distinct]
        counts = np.fromiter(map(len, ids), "i8", len(ids)) // 4
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        return gathered(np.frombuffer(b"".join(ids), "<u4"), counts, coded.indices.to_numpy(), sizes)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        texts = texts.fill_null("")
        other = pc.match_substring_regex(texts, NOT_PLAIN)
        ids, sizes = self._plain(texts.filter(pc.invert(other)))
        plain = iter(np.split(ids, np.cumsum(sizes)[:-1]))
        rest = iter(self.tokenizer.encode_batch_fast(texts.filter(other).to_pylist(), add_special_tokens=False))
        return [np.array(next(rest).ids, "<u4") if o else next(plain) for o in other.to_pylist()]


def gathered(ids: np.ndarray, counts: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in order, and how many each text has.

    ``ids`` are those of distinct words, ``counts`` the number of ids of each, ``words`` the
    word numbers of all texts and ``sizes`` the number of words of each text.
    """
    starts = np.cumsum(counts) - counts
    own = counts[words]
    ends = np.cumsum(own)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[words] - ends + own, own)
    return ids[place], np.diff(np.concatenate([[0], ends])[np.cumsum(sizes)], prepend=0)
