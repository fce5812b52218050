"""Models learned from the news tables with Spark ML.

* ``title_sentiment_model``: title words -> title sentiment (L1-regularized
  linear regression on hashed word flags).
* ``news_topic_classifier``: title words -> topic among economy, microsoft,
  palestine and other (L1-regularized multinomial logistic regression).
* ``popularity_forecast``: early feedback slots and news attributes -> final
  popularity per item and platform (linear regression on log counts).

Items are distinct ``id_link`` values, each taking its latest collection.
Items whose id ends in a chosen digit are held out: never trained on, and
used to measure quality.  Feature extraction (tokenizing, hashing) and the
optimizers are distributed Spark ML stages; the only driver-side state is the
fitted coefficient vector, whose size is fixed by the hashing width.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.parse import lenient_double
from fathom.operators.latest import latest_per_key
from fathom.operators.relational import materialize
from fathom.plans.feedback import feedback_current
from fathom.sources.tables import read_table

#: Hashing width of title word features.
TITLE_FEATURES = 1 << 16
#: Topics the classifier tells apart; every other topic is "other".
CLASSIFIED_TOPICS = ("economy", "microsoft", "palestine")
OTHER_TOPIC = "other"
#: Held-out items end in these digits.
SENTIMENT_HOLDOUT_DIGIT = "7"
TOPIC_HOLDOUT_DIGIT = "3"
#: Slots (20 minutes each) that count as early feedback.
EARLY_SLOTS = 6


def latest_items(news: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per item: its latest collection, limited to ``columns`` (all
    when empty).  Projecting first keeps long texts the model does not use
    (headlines) out of the shuffle."""
    if columns:
        news = news.select("id_link", "fetched_at", *[c for c in columns if c not in ("id_link", "fetched_at")])
    return latest_per_key(news, ["id_link"], "fetched_at")


def held_out(digit: str) -> Column:
    return F.col("id_link").endswith(digit)


def _title_features() -> list:
    """Title words (runs of ASCII letters, lower-cased) as hashed presence flags.

    Topic and sentiment hinge on a few telling words, so the models use L1
    regularization, which keeps only those words' weights.
    """
    return [RegexTokenizer(inputCol="title", outputCol="_words", pattern="[^a-zA-Z]+",
                           toLowercase=True, minTokenLength=2),
            HashingTF(inputCol="_words", outputCol="features", numFeatures=TITLE_FEATURES,
                      binary=True)]


def sentiment_items(news: DataFrame) -> DataFrame:
    """Items with a title: id_link, title, label (NULL when unreadable), held_out."""
    return (latest_items(news, ("title", "sentiment_title")).where(F.col("title").isNotNull())
            .select("id_link", "title", lenient_double("sentiment_title").alias("label"),
                    held_out(SENTIMENT_HOLDOUT_DIGIT).alias("held_out")))


def title_sentiment_model(news: DataFrame, reg_param: float = 0.003) -> DataFrame:
    """Predicted title sentiment in [-1, 1] for every item with a title."""
    items = sentiment_items(news)
    train = items.where(~F.col("held_out") & F.col("label").isNotNull())
    reg = LinearRegression(featuresCol="features", labelCol="label", predictionCol="_pred",
                           regParam=reg_param, elasticNetParam=1.0, maxIter=40)
    model = Pipeline(stages=_title_features() + [reg]).fit(train)
    scored = model.transform(items)
    return scored.select("id_link", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_pred")))
                         .alias("predicted"))


def topic_label(topic: str = "topic") -> Column:
    """Trimmed, lower-cased topic; unlisted topics become ``other``; NULL stays NULL."""
    t = F.lower(F.trim(F.col(topic)))
    return F.when(t.isNull(), F.lit(None).cast("string")) \
        .when(t.isin(list(CLASSIFIED_TOPICS)), t).otherwise(F.lit(OTHER_TOPIC))


def topic_items(news: DataFrame) -> DataFrame:
    return (latest_items(news, ("title", "topic")).where(F.col("title").isNotNull())
            .select("id_link", "title", topic_label().alias("topic_label"),
                    held_out(TOPIC_HOLDOUT_DIGIT).alias("held_out")))


def news_topic_classifier(news: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Predicted topic for every item with a title."""
    items = topic_items(news)
    labels = list(CLASSIFIED_TOPICS) + [OTHER_TOPIC]
    train = items.where(~F.col("held_out") & F.col("topic_label").isNotNull())
    indexer = StringIndexer(inputCol="topic_label", outputCol="label", stringOrderType="alphabetAsc")
    indexer_model = indexer.fit(train.select("topic_label"))
    index_to_topic = indexer_model.labels
    clf = LogisticRegression(featuresCol="features", labelCol="label", predictionCol="_pred",
                             family="multinomial", regParam=reg_param, elasticNetParam=1.0,
                             maxIter=40)
    model = Pipeline(stages=_title_features() + [indexer_model, clf]).fit(train)
    scored = model.transform(items.withColumn("topic_label", F.coalesce("topic_label", F.lit(labels[0]))))
    mapping = F.create_map(*[x for i, t in enumerate(index_to_topic) for x in (F.lit(float(i)), F.lit(t))])
    return scored.select("id_link", mapping[F.col("_pred")].alias("predicted_topic"))


def popularity_examples(feedback: DataFrame, news: DataFrame, early_slots: int = EARLY_SLOTS) -> DataFrame:
    """Per (item, platform) with early feedback: the latest early count, the
    final count (label; NULL when not measured) and item attributes."""
    current = feedback_current(feedback).where(F.col("popularity") >= 0)
    per_item = current.groupBy("id_link", "platform").agg(
        F.max(F.when(F.col("slot") <= early_slots, F.struct("slot", "popularity"))).alias("_early"),
        F.max(F.struct("slot", "popularity")).alias("_final"))
    items = latest_items(news, ("title", "topic", "sentiment_title")).select(
        "id_link", topic_label().alias("topic_label"),
        F.coalesce(lenient_double("sentiment_title"), F.lit(0.0)).alias("sentiment"),
        F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_chars"))
    return (per_item.where(F.col("_early").isNotNull())
            .join(items, "id_link", "left")
            .select("id_link", "platform",
                    F.col("_early.popularity").alias("early_popularity"),
                    F.col("_early.slot").cast("double").alias("early_slot"),
                    F.col("_final.popularity").alias("final_popularity"),
                    (F.col("_final.slot") > early_slots).alias("measured_later"),
                    F.coalesce("topic_label", F.lit(OTHER_TOPIC)).alias("topic_label"),
                    F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
                    F.coalesce("title_chars", F.lit(0.0)).alias("title_chars"),
                    held_out(SENTIMENT_HOLDOUT_DIGIT).alias("held_out")))


def popularity_forecast(feedback: DataFrame, news: DataFrame, early_slots: int = EARLY_SLOTS) -> DataFrame:
    """Forecast final popularity per (item, platform) from early feedback.

    Columns: id_link, platform, early_popularity, predicted_final (never below
    the early count), final_popularity (the observed value, for evaluation),
    measured_later (whether that value is from after the early slots) and held_out.
    """
    examples = materialize(popularity_examples(feedback, news, early_slots).withColumn(
        "log_early", F.log1p(F.col("early_popularity").cast("double"))))
    # A count from the early window itself would teach that nothing grows.
    train = examples.where(~F.col("held_out") & F.col("measured_later")).withColumn(
        "label", F.log1p(F.col("final_popularity").cast("double")))
    stages = [
        StringIndexer(inputCols=["platform", "topic_label"], outputCols=["_platform_i", "_topic_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_platform_i", "_topic_i"], outputCols=["_platform_v", "_topic_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["log_early", "early_slot", "sentiment", "title_chars",
                                   "_platform_v", "_topic_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="_pred",
                         regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    predicted = F.greatest(F.expm1(F.col("_pred")), F.col("early_popularity").cast("double"))
    return model.transform(examples).select(
        "id_link", "platform", "early_popularity", predicted.alias("predicted_final"),
        "final_popularity", "measured_later", "held_out")


def title_sentiment_model_from(spark: SparkSession, folder: str) -> DataFrame:
    return title_sentiment_model(read_table(spark, folder, "news"))


def news_topic_classifier_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_topic_classifier(read_table(spark, folder, "news"))


def popularity_forecast_from(spark: SparkSession, folder: str) -> DataFrame:
    return popularity_forecast(read_table(spark, folder, "feedback"), read_table(spark, folder, "news"))
