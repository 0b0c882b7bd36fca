"""Token ids of whole texts, remembering the ids of text parts already met.

For tokenizers that drop white space, a text's ids are those of its words one
after another; for those that also split words into runs of letters, single
digits and runs of marks, they are those of these parts. Natural text repeats
its parts, so most of them are looked up instead of being encoded again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from threadline.llm.arrays import text_bytes, word_hashes, word_spans

REMEMBERED_PARTS = 4_000_000
PROBE = ("New tokens.", "don't", "x1,y", "Äußerst")
PROBE_PARTS = ("ab", "1", "2", "c", ",;", "dé")

LETTER, DIGIT, MARK = 1, 2, 3
_kinds = np.full(256, MARK, np.uint8)
_kinds[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
_kinds[48:58] = DIGIT
# Words with an apostrophe or with a character outside Latin letters up to U+024F are encoded whole.
_whole = np.zeros(256, bool)
_whole[[0x27, 0xC2, *range(0xCA, 256)]] = True
_whole_pairs = ((0x3C, 0x7C), (0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0))


class WordTokenizer:
    """Encodes Arrow text columns to arrays of ids."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._by_word = self._ids(" \n".join(PROBE) + " ") == [token for text in PROBE for token in self._ids(text)]
        self._by_part = self._by_word and self._ids("".join(PROBE_PARTS)) == [
            token for part in PROBE_PARTS for token in self._ids(part)]
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)
        self._first = np.empty(0, np.int64)
        self._count = np.empty(0, np.int64)
        self._stored = np.empty(0, self.dtype)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _part_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Starts and ends of the parts that are encoded on their own, and whether each is a whole word."""
        odd = np.append(_whole[data], False)
        for first, second in _whole_pairs:
            odd[:-2] |= (data[:-1] == first) & (data[1:] == second)
        seen = np.append(0, np.cumsum(odd[:-1]))
        whole = (seen[ends] > seen[starts]) | (not self._by_part)
        kinds = _kinds[data]
        border = np.ones(len(data) + 1, bool)
        border[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1 - whole.astype(np.int8)
        inside[ends] -= 1 - whole.astype(np.int8)
        inner = border & (np.cumsum(inside, dtype=np.int8) > 0)
        opening, closing = inner.copy(), inner
        closing[starts] = False
        opening[starts] = True
        closing[ends] = True
        firsts = np.flatnonzero(opening)
        return firsts, np.flatnonzero(closing), np.isin(firsts, starts[whole], assume_unique=True)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               whole: np.ndarray) -> None:
        """Encode parts not met before: plain ones joined by spaces, whole words as a list."""
        joined, sizes, order = [], [], []
        for places, listed in ((np.flatnonzero(~whole), False), (np.flatnonzero(whole), True)):
            if not len(places):
                continue
            parts = [data[low:high].tobytes().decode() for low, high in zip(starts[places], ends[places], strict=True)]
            found = self._tokenizer.encode(parts if listed else " ".join(parts), is_pretokenized=listed,
                                           add_special_tokens=False)
            if listed:  # special tokens inside a word carry no word number
                ids = [self._ids(part) for part in parts] if None in found.word_ids else None
                if ids is not None:
                    joined.append(np.array([token for part in ids for token in part], self.dtype))
                    sizes.append(np.array([len(part) for part in ids], np.int64))
                    order.append(hashes[places])
                    continue
            joined.append(np.array(found.ids, self.dtype))
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(parts)))
            order.append(hashes[places])
        count = np.concatenate(sizes)
        first = np.cumsum(count) - count + len(self._stored)
        self._stored = np.concatenate([self._stored, *joined])
        known = np.concatenate([self._known, *order])
        by_hash = np.argsort(known, kind="stable")
        self._known = known[by_hash]
        self._first = np.concatenate([self._first, first])[by_hash]
        self._count = np.concatenate([self._count, count])[by_hash]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and where each text's ids start; null and empty texts have none."""
        if not self._by_word:
            found = [self._ids(text or "") for text in texts.to_pylist()]
            return (np.array([token for ids in found for token in ids], self.dtype),
                    np.append(0, np.cumsum([len(ids) for ids in found], dtype=np.int64)))
        if len(self._known) > REMEMBERED_PARTS:
            self._forget()
        data, offsets = text_bytes(texts)
        starts, ends, _ = word_spans(data, offsets)
        if not len(starts):
            return np.empty(0, self.dtype), np.zeros(len(offsets), np.int64)
        starts, ends, whole = self._part_spans(data, starts, ends)
        # a part and a whole word of the same letters have the same ids, so one table serves both
        hashes, places, back = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, hashes)
        met = at < len(self._known)
        met[met] = self._known[at[met]] == hashes[met]
        if not met.all():
            new = places[~met]
            self._learn(data, hashes[~met], starts[new], ends[new], whole[new])
            at = np.searchsorted(self._known, hashes)
        count, first = self._count[at][back], self._first[at][back]
        total = np.append(0, np.cumsum(count))
        ids = self._stored[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process and definition, shared by its tasks."""
    return WordTokenizer(definition)
