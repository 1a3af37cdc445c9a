"""A topic classifier that scores posts beyond exact lexicon hits.

The collector's token rule misses 'estupro!', '#estupro' and the multi-word
entries. A logistic regression over hashed TF-IDF word features, trained on
the token rule's labels, learns which words carry the topic, so posts with a
punctuated or hashtagged topic word, or with the vocabulary around it, score
high although the rule rejects them.

The pipeline is MLlib end to end (regex tokenizer, hashing term frequencies,
IDF, L-BFGS logistic regression), so features and training run in the JVM
over the partitioned data. Each distinct status is used once; a stable hash
of its id puts about a fifth of them in a held-out split for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.text import UNICODE_WORD, matches_lexicon
from vigia.session import run_dir
from vigia.sources.tables import read_statuses


def labelled_posts(statuses: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """(id, text, label, split): one row per distinct id with text, labelled by the token rule."""
    keyed = statuses.where(F.col("id").isNotNull() & F.col("text").isNotNull())
    first = keyed.groupBy("id").agg(F.min(F.struct("received_at", "text")).alias("f"))
    posts = first.select("id", F.col("f.text").alias("text"))
    label = F.coalesce(matches_lexicon("text"), F.lit(False)).cast("double")
    split = F.when(F.pmod(F.xxhash64("id"), F.lit(100)) < holdout_percent, "test").otherwise("train")
    return posts.select("id", "text", label.alias("label"), split.alias("split"))


def topic_pipeline(features: int = 1 << 18, reg: float = 0.01, iterations: int = 50) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=UNICODE_WORD, gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations)
    return Pipeline(stages=[tokens, tf, idf, lr])


def train_topic_model(posts: DataFrame) -> PipelineModel:
    """The fitted pipeline, as read back from the shared folder.

    A freshly fitted model holds its training summary and through it the session,
    which cannot be sent to tasks once any query of the session was observed.
    """
    path = run_dir(posts.sparkSession, "topic-model")
    topic_pipeline().fit(posts.where(F.col("split") == "train")).save(path)
    return PipelineModel.load(path)


def score_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(id, split, label, score, predicted): score is the model's probability of the topic."""
    scored = model.transform(posts)
    return scored.select(
        "id",
        "split",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def run_topic_post_classifier(spark: SparkSession, folder: str) -> DataFrame:
    posts = labelled_posts(read_statuses(spark, folder)).cache()
    return score_posts(train_topic_model(posts), posts)
