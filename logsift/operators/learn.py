"""A learned threat classifier trained on analyst labels (Spark ML).

Features are tokens of the masked message, the URI path segments and one
token each for status, sourcetype, action and severity; they are hashed and
fed to a multinomial logistic regression.  Training and scoring run as Spark
ML stages, so both scale with the data.  Predictions are always one of the
trained labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import mask_digits


def feature_text() -> Column:
    def tag(name: str, col: str) -> Column:
        return F.concat(F.lit(f" {name}_"), F.coalesce(F.lower(F.trim(F.col(col).cast("string"))), F.lit("none")))

    return F.concat(
        F.coalesce(F.lower(mask_digits(F.col("event"))), F.lit("")),
        F.lit(" "),
        F.coalesce(F.lower(F.regexp_replace(mask_digits(F.col("uri")), "[/?=&._-]+", " u_")), F.lit("")),
        tag("status", "http_status"), tag("st", "sourcetype"), tag("act", "action"), tag("sev", "severity"),
    )


def train_classifier(labelled: DataFrame, num_features: int = 1 << 16, reg: float = 0.01, iterations: int = 20) -> PipelineModel:
    rows = labelled.where(F.col("label").isNotNull()).withColumn("_text", feature_text())
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="skip")
    stages = [
        indexer,
        RegexTokenizer(inputCol="_text", outputCol="_tok", pattern=r"[^\w#]+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_y", predictionCol="_pred", maxIter=iterations,
                           regParam=reg, family="multinomial", probabilityCol="_prob", rawPredictionCol="_raw"),
    ]
    fitted = Pipeline(stages=stages).fit(rows)
    labels = fitted.stages[0].labels
    # the scoring model leaves the label indexer out, so unlabelled rows are kept
    return PipelineModel(stages=fitted.stages[1:] + [IndexToString(inputCol="_pred", outputCol="predicted", labels=labels)])


def predict(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Add ``predicted`` to each row; other columns are kept."""
    scored = model.transform(events.withColumn("_text", feature_text()))
    return scored.drop("_text", "_tok", "_tf", "_features", "_pred", "_prob", "_raw", "_y")


def train_eval_split(labelled: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows: ``case_id mod folds <> 0``; held-out rows: ``case_id mod folds = 0``."""
    known = labelled.where(F.col("label").isNotNull())
    held = F.pmod(F.col("case_id"), F.lit(folds)) == 0
    return known.where(~held), known.where(held)
