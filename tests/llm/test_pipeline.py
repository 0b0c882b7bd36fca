"""The whole corpus pipeline on a small table with odd rows and columns."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from threadline.llm import secret_scan
from threadline.llm.queries import tokenizer_file
from threadline.session import scratch_path


def test_a_whole_run_packs_clean_documents_once_per_mix(spark, small_dir):
    folder = scratch_path(spark, "test-corpus")
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    good = docs.where("lang = 'en' and length(text) > 2000").orderBy("doc_id").first()
    # A made-up credential, a copy with one word changed, repeated rows, and rows without text, id or source.
    key = "Zk3vQ9xLw7Rt2Yp8Bn5M"
    odd = spark.createDataFrame([
        (9001, f"{good.text} changed", "en", "web"), (9001, f"{good.text} changed", "en", "web"), (9002, None, "en", None),
        (9003, "", None, "web"), (None, good.text[:1500], "en", "web")], "doc_id long, text string, lang string, source string")
    secret = docs.where(F.col("doc_id") == good.doc_id).select(
        "doc_id", F.concat("text", F.lit(f" the client secret is {key} now")).alias("text"), "lang", "source")
    # Columns named like those that the stages use themselves.
    table = docs.where(F.col("doc_id") != good.doc_id).select("doc_id", "text", "lang", "source").unionByName(secret).unionByName(odd)
    for name in ("slot", "row_no", "place", "taken_words", "ids"):
        table = table.withColumn(name, F.lit(5))
    table.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).write.parquet(f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length > 0
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        documents[piece.doc_id].append(piece)
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    assert good.doc_id in documents and not {9001, 9002, 9003, None} & documents.keys()
    # The pieces of each copy join to one text, which no longer holds the secret.
    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = sorted((piece for piece in documents[good.doc_id]), key=lambda piece: (piece.doc_tokens, piece.start))
    text = tokenizer.decode([token for piece in found for token in np.frombuffer(piece.ids, "<u4").tolist()])
    assert key.lower() not in text.replace(" ", "").lower()
    assert secret_scan.PLACEHOLDER.strip("[]").lower() in text.lower()
