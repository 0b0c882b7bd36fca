"""Row proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from threadline.llm.merkle_manifest import folded, proof_digest, prove_rows, row_digest


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top of the nodes and each node's siblings, before and after it, level by level."""
    sides, below = [[] for _ in nodes], [[place] for place in range(len(nodes))]
    while len(nodes) > 1:
        parents, owned = [], []
        for first in range(0, len(nodes), 8):
            run = nodes[first:first + 8]
            for slot in range(len(run)):
                for leaf in below[first + slot]:
                    sides[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            parents.append(_digest(*run))
            owned.append([leaf for leaves in below[first:first + 8] for leaf in leaves])
        nodes, below = parents, owned
    return nodes[0], sides


def _written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _expected(rows):
    groups = {}
    for lang, key, text in rows:
        groups.setdefault(lang, []).append((key is not None, key or 0, _digest(_written(key), _written(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order]
    root, above = _tree([top for top, _ in trees])
    return sorted((leaf, top, root, sides + upper) for lang, (top, found), upper in zip(order, trees, above, strict=True)
                  for (*_, leaf), sides in zip(sorted(groups[lang]), found, strict=True))


def _leaves(spark, rows):
    # Columns named like the operator's own intermediate ones must come back unharmed.
    table = spark.createDataFrame([(*row, "t", 7) for row in rows], "lang string, key long, text string, tree string, position int")
    return table.repartition(5).withColumn("leaf", row_digest(F.col("key"), F.col("text")))


def test_proofs_match_a_plain_tree(spark):
    # Groups of several blocks, of one block, of one row, null and empty names, repeated rows and null keys.
    sizes = {"en": 1100, None: 65, "": 9, "-": 1, "é": 8, "z": 2}
    rows = [(lang, number // 2 if lang == "" else number, None if number % 50 == 7 else f"text {number} ß" * (number % 3))
            for lang, size in sizes.items() for number in range(size)]
    rows += [("en", None, "no key"), ("en", None, None), ("en", 3, "text 3 ß"), ("z", 0, ""), ("z", 0, "")]
    proven = prove_rows(_leaves(spark, rows), "lang", ["key"]).cache()
    found = sorted((row.leaf, row.subroot, row.root, [tuple(side) for side in row.proof]) for row in proven.collect())
    assert found == _expected(rows)
    assert proven.where(folded("leaf", "proof") != F.col("root")).count() == 0
    assert proven.where("tree <> 't' or position <> 7").count() == 0
    changed = proven.withColumn("changed", folded(row_digest(F.col("key"), F.lit("other")), "proof"))
    assert changed.where("changed = root").count() == 0
    row = proven.where("key = 5 and lang = 'en'").select("proof", proof_digest("proof").alias("digest")).first()
    assert row.digest == _digest(*[before + after for before, after in row.proof])


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    row = prove_rows(_leaves(spark, [("en", 1, "a")]), "lang", ["key"]).first()
    assert row.leaf == row.subroot == row.root == _digest("1:1", "1:a") and row.proof == []
    assert prove_rows(_leaves(spark, []), "lang", ["key"]).count() == 0
