"""Token ids of text batches, each distinct word encoded once.

For tokenizers that drop white space, lower-case, and split letters from punctuation, as
word-level BPE files do: the ids of a text are then the ids of its words in a row.  Words
repeat, so a task keeps the ids of those it has seen and puts texts together from them.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 700_000

# Bytes of text encoded at once.
SLICE_BYTES = 12_000_000

# Punctuation that always forms one piece when it ends a word; the apostrophe does not.
_TAIL = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_LATIN_LETTERS = [chr(c) for c in range(0x250) if chr(c).isalpha()]


class TextEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._model = self._tokenizer.model
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        # How the pre-tokenizer spells each Latin letter for the model.
        self._spelling = {ord(c): split(c)[0][0] for c in _LATIN_LETTERS}
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = array("I")
        self._ends = array("q", [0])

    def _remember(self, word: str, ids: list[int]) -> int:
        self._ids.extend(ids)
        self._ends.append(len(self._ids))
        self._known[word] = entry = len(self._ends) - 2
        return entry

    def _ids_of(self, entry: int) -> list[int]:
        return self._ids[self._ends[entry]:self._ends[entry + 1]].tolist()

    def _learn(self, word: str) -> int:
        stem = word.rstrip(_TAIL)
        lower = stem.lower()
        if not stem.isalpha() or max(lower) >= "ɐ" or len(lower) != len(stem):
            return self._remember(word, self._tokenizer.encode(word, add_special_tokens=False).ids)
        entry = self._known.get(lower)
        if entry is None:
            ids = [t.id for t in self._model.tokenize(lower.translate(self._spelling))]
            entry = self._remember(lower, ids)
        if len(stem) < len(word):
            tail = word[len(stem):]
            end = self._known.get(tail)
            ids = self._ids_of(entry) + self._ids_of(self._learn(tail) if end is None else end)
            return self._remember(word, ids)
        if lower != word:
            self._known[word] = entry
        return entry

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row starts (one more at the end)."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        rows = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        entries = list(map(self._known.get, distinct))
        for i, entry in enumerate(entries):
            if entry is None:
                entries[i] = self._learn(distinct[i])
        used = np.array(entries, np.int64)[coded.indices.to_numpy()]
        bounds = np.array(self._ends)
        lengths = np.diff(bounds)[used]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(bounds[used] - ends[:-1], lengths)
        return np.array(self._ids)[at], ends[rows]


@lru_cache(1)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of this process, so that later tasks know the words of earlier ones."""
    return TextEncoder(tokenizer_path)
