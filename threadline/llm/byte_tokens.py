"""Token ids of whole texts for byte-level tokenizers, which keep white space.

Such a tokenizer cuts a text into parts before it merges bytes, and a part's
ids depend on the part alone. Parts end where words and white space meet: a
word takes the one space before it, the white space before that is one part,
and a line break or tab right before a word is one of its own. A mark after a
letter starts a part too, but for apostrophes. Natural text repeats its words,
so most parts are looked up instead of being encoded again.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadline.llm.arrays import slices, text_bytes, word_hashes, word_spans
from threadline.llm.word_tokens import REMEMBERED_PARTS, WordTokenizer

# White space outside ASCII. It may join the white space around it, so its texts are encoded whole.
WIDE_SPACES = "\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_PROBE = " It's  12 \n\n\tnew,\n old (ß) \r\nends. \n"

_letters = np.zeros(256, bool)
_letters[[*range(65, 91), *range(97, 123)]] = True
_marks = np.zeros(256, bool)
_marks[[code for code in range(0x21, 0x7F) if not chr(code).isalnum() and chr(code) != "'"]] = True


class ByteTokenizer(WordTokenizer):
    """Encodes Arrow text columns to arrays of ids, white space included."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole_texts = "|".join([f"[{WIDE_SPACES}]", *special])
        probe = pa.array([SPACED_PROBE])
        self._in_parts = self._encode_parts(probe)[0].tolist() == self._ids(SPACED_PROBE)

    @staticmethod
    def _parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Borders of all parts, from the first byte to the end of the last text."""
        starts, ends, _ = word_spans(data, offsets)
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        inner = ~border[starts]
        spaced = inner & (data[starts - 1] == 0x20)
        border[starts[~spaced]] = True
        border[starts - inner] = True
        border[ends] = True
        border[1:-1] |= _letters[data[:-1]] & _marks[data[1:]]
        return np.flatnonzero(border)

    def _encode_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, self.dtype), np.zeros(len(offsets), np.int64)
        if len(self._known) > REMEMBERED_PARTS:
            self._forget()
        borders = self._parts(data, offsets)
        starts, ends = borders[:-1], borders[1:]
        hashes, places, back = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = places[~np.isin(hashes, self._known, assume_unique=True)]
        if len(new):
            self._learn(data, word_hashes(data, np.sort(starts[new]), np.sort(ends[new])), np.sort(starts[new]),
                        np.sort(ends[new]), np.ones(len(new), bool))
        at = np.searchsorted(self._known, hashes)[back]
        count, first = self._count[at], self._first[at]
        total = np.append(0, np.cumsum(count))
        ids = self._stored[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and where each text's ids start; null and empty texts have none."""
        if self._in_parts:
            odd = pc.fill_null(pc.match_substring_regex(texts, self._whole_texts), False)
        else:
            odd = pa.array([True] * len(texts), pa.bool_())
        found, counts = [np.empty(0, self.dtype)], [np.zeros(1, np.int64)]
        for low, high in slices(texts):
            ids, places = self._encode_parts(texts.slice(low, high - low))
            found.append(ids)
            counts.append(np.diff(places))
        ids, sizes = np.concatenate(found), np.concatenate(counts)
        places = np.cumsum(sizes)
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if not len(rows):
            return ids, places
        pieces, at = [], 0
        for row in rows:
            whole = np.array(self._ids(texts[int(row)].as_py() or ""), self.dtype)
            pieces += [ids[at:places[row]], whole]
            at, sizes[row + 1] = places[row + 1], len(whole)
        return np.concatenate([*pieces, ids[at:]]), np.cumsum(sizes)


@lru_cache(maxsize=2)
def byte_tokenizer(definition: str) -> ByteTokenizer:
    """One tokenizer per worker process and definition, shared by its tasks."""
    return ByteTokenizer(definition)
