"""A learned garment classifier for titles the keyword rules miss.

Confirmed mappings give labelled titles: a mapped product's garment type is
its blank's type. Titles are tokenised, hashed into term counts and used to
fit a multinomial naive Bayes model with Spark ML, which trains with one
distributed aggregation of term counts per label. Predictions carry the
model's probability of the chosen label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def labelled_titles(mappings: DataFrame, blanks: DataFrame) -> DataFrame:
    """``(title, garment)`` from mappings whose blank has a garment type."""
    return (mappings.select(F.col("product").alias("title"), "blank_id")
            .join(blanks.select("blank_id", F.col("garment_type").alias("garment")), "blank_id")
            .filter(F.col("garment").isNotNull() & (F.col("garment") != ""))
            .select("title", "garment").distinct())


def fit_title_model(labelled: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    indexer = StringIndexer(inputCol="garment", outputCol="label", handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        indexer,
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(labelled)
    tokenizer, tf, label_index, bayes = fitted.stages
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_garment", labels=label_index.labels)
    return PipelineModel(stages=[tokenizer, tf, bayes, to_name])


def predict_garments(model: PipelineModel, titles: DataFrame, title_col: str = "title") -> DataFrame:
    scored = model.transform(titles.withColumnRenamed(title_col, "title"))
    return scored.select(F.col("title").alias(title_col), "predicted_garment",
                         F.array_max(vector_to_array("probability")).alias("confidence"))
