"""Learn a sentiment model from few judged texts and many unjudged ones.

A model learned from the judged texts guesses the labels of the others; these then count for each label by its
probability when the model is learned anew, and so on (expectation maximisation around naive Bayes).
Words that keep company with judged ones thus get a tone of their own. Each round is one pass over the word counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import head_tokens
from newslens.operators.classifier import CLASSES, FEATURES, PROBABILITY, TOKENS, TextClassifierModel, label_index

#: Rounds of guessing, and how much an unjudged text counts against a judged one.
ROUNDS, TRUST = 3, 0.2
NUM_FEATURES = 1 << 16


def hashing() -> HashingTF:
    return HashingTF(inputCol=TOKENS, outputCol=FEATURES, numFeatures=NUM_FEATURES)


def word_features(docs: DataFrame, token_limit: int, text: str = "text") -> DataFrame:
    """``docs`` with the hashed counts of the tokens that the model reads, in place of the text."""
    return hashing().transform(docs.withColumn(TOKENS, head_tokens(F.col(text), token_limit))).drop(TOKENS, text)


def _weighted(rows: DataFrame, label: Column, weight: Column) -> DataFrame:
    return rows.select(F.col(FEATURES), label_index(label), weight.cast("double").alias("weight"))


def learn(judged: DataFrame, unjudged: DataFrame | None = None, label: str = "label", rounds: int = ROUNDS, trust: float = TRUST) -> NaiveBayesModel:
    """Fit on rows of ``word_features``: ``judged`` with their label, ``unjudged`` without."""
    spark = judged.sparkSession
    # One empty text for each class: the learner only knows classes that it has seen.
    every = spark.createDataFrame([(Vectors.sparse(NUM_FEATURES, {}), name) for name in CLASSES], [FEATURES, "name"])
    known = _weighted(judged, F.col(label), F.lit(1)).unionByName(_weighted(every, F.col("name"), F.lit(1)))
    learner = NaiveBayes(featuresCol=FEATURES, labelCol="__nl_label", weightCol="weight", probabilityCol=PROBABILITY)
    model = learner.fit(known)
    for _ in range(rounds if unjudged is not None else 0):
        guessed = model.transform(unjudged.select(FEATURES)).select(FEATURES, F.posexplode(vector_to_array(PROBABILITY)).alias("nth", "chance"))
        name = F.get(F.array(*map(F.lit, CLASSES)), F.col("nth"))
        # A guess that hardly counts changes nothing, and leaving it out saves most of the rows.
        guesses = _weighted(guessed.where("chance > 0.001"), name, F.col("chance") * trust)
        model = learner.fit(known.unionByName(guesses))
    return model


def as_classifier(model: NaiveBayesModel, token_limit: int) -> TextClassifierModel:
    """The model as the scoring jobs take it."""
    return TextClassifierModel(PipelineModel([hashing(), model]), token_limit)


def share_right(model: NaiveBayesModel, rows: DataFrame, label: str = "label") -> float | None:
    """Share of rows that the model labels right; None without rows."""
    name = F.get(F.array(*map(F.lit, CLASSES)), F.col("prediction").cast("int"))
    return model.transform(rows).agg(F.avg((name == F.col(label)).cast("double"))).first()[0]
