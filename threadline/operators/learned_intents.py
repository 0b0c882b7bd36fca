"""An intent model learned from what the keyword rules can label."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.intent import OTHER_INTENT
from threadline.operators.features import conversation_intent
from threadline.operators.vectors import words
from threadline.session import scratch_path, stage

HELD_BACK = 5
MIN_CONFIDENCE = 0.5
WORD_FEATURES = 1 << 13
PENALTY = 1e-4


def learn_intents(turns: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Keyword intent of each conversation, and a learned one where the rules find none.

    A logistic regression over words and word pairs of the first customer turn
    learns from the conversations that the rules label. Every fifth
    conversation id is held back, so the model can be judged on those.
    ``intent`` takes the model's label in place of 'Other' if its probability
    is at least ``min_confidence``. With nothing to learn from, the model's
    columns are null.
    """
    openers = conversation_intent(turns).select("conversation_id", F.col("intent").alias("rule_intent"), words("opener_text").alias("words"))
    openers = stage(openers, scratch_path(turns.sparkSession, "opener-words"))
    labelled = openers.where((F.col("rule_intent") != OTHER_INTENT) & (F.col("conversation_id") % HELD_BACK != 0))
    labels = sorted(row.rule_intent for row in labelled.select("rule_intent").distinct().collect())  # at most one per rule
    if len(labels) < 2:
        learned = openers.withColumns({"model_intent": F.lit(labels[0] if labels else None).cast("string"),
                                       "confidence": F.lit(1.0 if labels else None).cast("double")})
    else:
        names = F.array(*map(F.lit, labels))
        steps = Pipeline(stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_FEATURES, binary=True),
            HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=WORD_FEATURES, binary=True),
            VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
            LogisticRegression(family="multinomial", regParam=PENALTY, standardization=False, tol=1e-4)])
        model = steps.fit(labelled.withColumn("label", (F.array_position(names, F.col("rule_intent")) - 1).cast("double")))
        learned = model.transform(openers).withColumns({
            "model_intent": names[F.col("prediction").cast("int")], "confidence": F.array_max(vector_to_array("probability"))})
    taken = (F.col("rule_intent") == OTHER_INTENT) & (F.col("confidence") >= min_confidence)
    return learned.select("conversation_id", "rule_intent", "model_intent", "confidence",
                          F.when(taken, F.col("model_intent")).otherwise(F.col("rule_intent")).alias("intent"))
