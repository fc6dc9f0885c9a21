"""A trainable sentiment classifier run natively by Spark ML.

The pipeline works on the project's tokens of the raw, case-sensitive text,
cut to the model's input limit (tokens after the limit never reach the
model), hashed into term counts, with the three classes in the fixed order
positive, negative, neutral. The default learner is multinomial naive Bayes,
which trains in a single aggregation pass over the data; ``method="logistic"``
fits ``IDF -> multinomial LogisticRegression`` instead, which makes one pass
per optimizer iteration. Scores are
the class probabilities; the label is the most probable class with ties to
neutral, then positive, then negative. Text without tokens gets null.

The fitted pipeline is saved with Spark's ML writer to any Spark file system
and loaded once per job; transform runs inside the executors' JVMs.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.sentiment import choose_label, sentiment_struct
from newslens.functions.text import head_tokens
from newslens.sources.feeds import FeedSpec

CLASSES = ("positive", "negative", "neutral")
TOKENS, _TF, FEATURES = "__nl_tokens", "__nl_tf", "__nl_features"
_RAW, PROBABILITY, _PRED = "__nl_raw", "__nl_probability", "__nl_prediction"
_LABEL = "__nl_label"


def label_index(label: F.Column) -> F.Column:
    index = F.when(label == "positive", 0.0).when(label == "negative", 1.0).when(label == "neutral", 2.0)
    # Declare three classes even if a split lacks one, so probabilities always have three entries.
    return index.alias(_LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 3, "name": _LABEL}})


class TextClassifierModel:
    def __init__(self, pipeline: PipelineModel, token_limit: int):
        self.pipeline = pipeline
        self.token_limit = token_limit

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        token_limit: int,
        text: str = "text",
        label: str = "label",
        method: str = "naive_bayes",
        num_features: int = 1 << 16,
        smoothing: float = 1.0,
        reg_param: float = 0.01,
        max_iter: int = 50,
    ) -> "TextClassifierModel":
        """Fit on rows with ``text`` and a lower-case ``label`` (positive, negative or neutral)."""
        staged = docs.select(
            head_tokens(F.col(text), token_limit).alias(TOKENS), label_index(F.col(label))
        ).where(F.col(_LABEL).isNotNull() & (F.size(TOKENS) > 0))
        outputs = {"rawPredictionCol": _RAW, "probabilityCol": PROBABILITY, "predictionCol": _PRED}
        if method == "naive_bayes":
            stages = [
                HashingTF(inputCol=TOKENS, outputCol=FEATURES, numFeatures=num_features),
                NaiveBayes(featuresCol=FEATURES, labelCol=_LABEL, modelType="multinomial", smoothing=smoothing, **outputs),
            ]
        elif method == "logistic":
            stages = [
                HashingTF(inputCol=TOKENS, outputCol=_TF, numFeatures=num_features),
                IDF(inputCol=_TF, outputCol=FEATURES),
                LogisticRegression(
                    featuresCol=FEATURES, labelCol=_LABEL, family="multinomial", regParam=reg_param,
                    maxIter=max_iter, **outputs,
                ),
            ]
        else:
            raise ValueError(f"unknown method {method!r}")
        # One empty word for each class: learners only know the classes that they have seen.
        every_class = docs.sparkSession.createDataFrame([([""], name) for name in CLASSES], f"{TOKENS} array<string>, name string")
        seen = staged.unionByName(every_class.select(TOKENS, label_index(F.col("name"))))
        return cls(Pipeline(stages=stages).fit(seen), token_limit)

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(posixpath.join(path, "pipeline"))
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(self.token_limit,)], "token_limit int").coalesce(1).write.mode("overwrite").json(
            posixpath.join(path, "spec")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifierModel":
        limit = spark.read.schema("token_limit int").json(posixpath.join(path, "spec")).first().token_limit
        return cls(PipelineModel.load(posixpath.join(path, "pipeline")), limit)

    def score(self, df: DataFrame, feed: FeedSpec, text: str = "text", labels: tuple[str, str, str] | None = None, out: str = "sentiment") -> DataFrame:
        """Add the sentiment struct of ``text``; works on batch and streaming frames."""
        names = labels or feed.labels
        cols = df.columns
        staged = df.withColumn(TOKENS, head_tokens(F.col(text), self.token_limit))
        predicted = self.pipeline.transform(staged)
        prob = vector_to_array(F.col(PROBABILITY))
        with_prob = predicted.select(*cols, TOKENS, prob.alias("__nl_p"))
        p, n, u = (F.col("__nl_p")[i] for i in range(3))
        sentiment = sentiment_struct(F.size(TOKENS) > 0, choose_label(p, n, u, names), p, n, u)
        return with_prob.select(*cols, sentiment.alias(out))
