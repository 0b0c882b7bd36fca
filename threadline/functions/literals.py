"""Large array literals built cheaply, and lookup tables made of them.

PySpark's ``lit(list)`` creates one literal expression per item, which makes
plans with thousands of items slow to build. Joining the items into one
string and splitting it gives a single foldable expression that constant
folding turns into one array literal.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\u0001"  # a control character that rule-table entries do not contain


def array_literal(items: list[str], element_type: str = "string") -> Column:
    """An ``array<element_type>`` literal of ``items`` (given as text); items may not hold the separator."""
    if not items:
        return F.array().cast(f"array<{element_type}>")
    if any(SEPARATOR in item for item in items):
        raise ValueError("array literal items may not contain the separator character")
    return F.split(F.lit(SEPARATOR.join(items)), SEPARATOR).cast(f"array<{element_type}>")


# Keys per hash bucket of a lookup table; a lookup scans one bucket.
BUCKET_SIZE = 8
# Marks per key that tell at once that most other strings are not in the table.
MARKS = 8
_XXHASH_SEED = 42  # the seed of Spark's xxhash64


class LookupTable:
    """A map from strings to numbers as a literal hash table.

    A map literal is searched key by key, so a rule table of thousands of keys
    would cost thousands of comparisons per lookup. Keys are grouped into
    buckets by ``xxhash64(key) mod buckets`` (computed here with the same
    hash Spark uses) and laid out as three flat literals: the keys bucket by
    bucket, their values, and each bucket's start. A lookup hashes the string
    and scans only its bucket's few keys. A fourth literal marks the hashes that
    occur, ``MARKS`` places for each key, so that most strings that are not in the
    table cost one hash and no scan.
    """

    def __init__(self, entries: dict[str, float], value_type: str):
        # A key holding the separator is left out to keep the layout intact; no text of a message holds it.
        entries = {key: value for key, value in entries.items() if SEPARATOR not in key}
        self.buckets = max(1, -(-len(entries) // BUCKET_SIZE))
        groups: list[list[str]] = [[] for _ in range(self.buckets)]
        for key in sorted(entries):
            groups[self.bucket_of(key)].append(key)
        keys = [key for group in groups for key in group]
        starts = [0]
        for group in groups:
            starts.append(starts[-1] + len(group))
        self.keys = array_literal(keys)
        self.values = array_literal([repr(entries[key]) for key in keys], value_type)
        self.starts = array_literal([str(start) for start in starts], "int")
        self.marks = max(1, MARKS * len(entries))
        self._marked = {self._hash(key) % self.marks for key in entries}
        self.marked = array_literal(["true" if place in self._marked else "false" for place in range(self.marks)], "boolean")

    @staticmethod
    def _hash(key: str) -> int:
        h = xxhash.xxh64_intdigest(key.encode("utf-8"), seed=_XXHASH_SEED)
        return h - (1 << 64) if h >= (1 << 63) else h

    def bucket_of(self, key: str) -> int:
        return self._hash(key) % self.buckets

    def may_hold(self, key: str) -> bool:
        """False for most strings that are not in the table, true for all that are."""
        return self._hash(key) % self.marks in self._marked

    def lookup(self, key: Column) -> Column:
        """The key's value, or null."""
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        start = F.element_at(self.starts, bucket + 1)
        size = F.element_at(self.starts, bucket + 2) - start
        found = F.array_position(F.slice(self.keys, start + 1, size), key).cast("int")
        marked = F.element_at(self.marked, F.pmod(F.xxhash64(key), F.lit(self.marks)).cast("int") + 1)
        return F.when(marked, F.when(found > 0, F.element_at(self.values, start + found)))
