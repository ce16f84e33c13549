"""Token ids of texts, encoded word by word.

The tokenizer drops white space and never joins words over it, so a text's ids
are those of its words in order. It also encodes a word's letters apart from
signs and digits. So each run of letters is encoded once and then looked up,
whatever signs it stands with. Words with letters of rarer scripts, apostrophes
or "<" (which may start a special token) are encoded as they are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from usersnap.llm.textbytes import LOWER, SPACE, buffers, row_blocks, words

#: Bytes of text encoded at a time: the tokenizer holds over 100 bytes for each id of a text.
BLOCK = 1 << 18
#: Words kept at a time.
KNOWN_WORDS = 600_000

#: Bytes of letters: ASCII ones, and those of the two-byte characters that start with 0xC3.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 192), 0xC3]] = True
#: Bytes whose words are not taken apart, with 0x97 and 0xB7 for the signs among the letters above.
_WHOLE = np.zeros(256, bool)
_WHOLE[[ord("'"), ord("<"), 0x97, 0xB7, *range(0xC0, 0xC3), *range(0xC4, 256)]] = True


def _units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with letters in lower case where words are taken apart, and where runs in them start."""
    word = np.cumsum(SPACE[data])
    whole = (np.bincount(word, _WHOLE[data]) > 0)[word]
    letter = _LETTER[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = (letter[1:] != letter[:-1]) & ~whole[1:]
    return np.where(whole, data, LOWER[data]), starts


class WordTokens:
    """Encodes string columns with a tokenizer given as its JSON definition."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known words in ascending order, and where each one's ids are. A dict takes ten times the memory.
        self._known = np.zeros(0, np.uint64)
        self._ids = np.zeros(0, np.uint32)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[bytes], lettered: np.ndarray) -> None:
        plain, others = np.flatnonzero(lettered).tolist(), np.flatnonzero(~lettered).tolist()
        # Runs of letters are encoded as one text: each ends with its only id that ends a word.
        joined = b" ".join(texts[k] for k in plain).decode()
        ids = np.array(self._tokenizer.encode(joined, add_special_tokens=False).ids, np.uint32)
        last = np.flatnonzero(self._ends[ids]) + 1
        encoded = self._tokenizer.encode_batch([texts[k].decode("utf-8", "replace") for k in others], add_special_tokens=False)
        counts = np.concatenate([np.diff(last, prepend=0), [len(e.ids) for e in encoded]]).astype(np.int64)
        first = len(self._ids) + np.cumsum(counts) - counts
        ascending = np.argsort(plain + others)
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._first, self._count = np.insert(self._first, at, first[ascending]), np.insert(self._count, at, counts[ascending])
        self._ids = np.concatenate([self._ids, ids, np.array([x for e in encoded for x in e.ids], np.uint32)])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; NULL has none."""
        data, offsets = buffers(column)
        for a, b in row_blocks(offsets, BLOCK):
            part, breaks = _units(data[offsets[a] : offsets[b]])
            found = words(part, offsets[a : b + 1] - offsets[a], lower=False, breaks=breaks)
            distinct, example, which = np.unique(found.hash, return_index=True, return_inverse=True)
            if len(self._known) > KNOWN_WORDS:
                self._forget()
            at = np.searchsorted(self._known, distinct)
            seen = at < len(self._known)
            seen[seen] = self._known[at[seen]] == distinct[seen]
            new = np.flatnonzero(~seen)
            if len(new):
                starts, ends = found.start[example[new]], found.end[example[new]]
                odd = np.concatenate([[0], np.cumsum(~_LETTER[part] | _WHOLE[part])])
                raw = part.tobytes()
                texts = [raw[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                self._learn(distinct[new], texts, odd[starts] == odd[ends])
            entry = np.searchsorted(self._known, distinct)[which]
            counts = self._count[entry]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids = self._ids[np.repeat(self._first[entry] - ends[:-1], counts) + np.arange(ends[-1])]
            rows = ends[found.rows]
            for s, e in zip(rows[:-1], rows[1:], strict=True):
                yield ids[s:e]
