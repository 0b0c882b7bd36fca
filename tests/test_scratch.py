"""Intermediate tables are removed once they have served."""

import os

import pytest

from threadline.session import Scratch, checkpoint_root, stage


def _folders(spark, name):
    root = checkpoint_root(spark).removeprefix("file:")
    return [entry for entry in os.listdir(root) if entry.startswith(name)]


def test_a_table_replaces_the_last_one_of_its_name(spark):
    scratch = Scratch(spark)
    rows = scratch.write("rounds-test", spark.range(3))
    rows = scratch.write("rounds-test", rows.selectExpr("id + 1 as id"))
    assert sorted(row.id for row in rows.collect()) == [1, 2, 3]
    assert len(_folders(spark, "rounds-test")) == 1
    scratch.remove("rounds-test", "never-written")
    assert not _folders(spark, "rounds-test")


def test_tables_of_others_stay(spark, tmp_path):
    given = str(tmp_path / "given")
    stage(spark.range(2), given)
    Scratch(spark).remove(given)
    assert spark.read.parquet(given).count() == 2


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_staged_texts_take_little_space(spark, tmp_path):
    texts = spark.range(0, 20_000, 1, 1).selectExpr("concat('your parcel ', sha2(string(id), 256), ' is on its way') as text")
    texts.write.parquet(str(tmp_path / "plain"))
    assert stage(texts, str(tmp_path / "staged")).count() == 20_000
    plain, staged = (sum(part.stat().st_size for part in (tmp_path / name).glob("*.parquet")) for name in ("plain", "staged"))
    assert staged < 0.7 * plain
