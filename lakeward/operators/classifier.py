"""PII column classifier trained on the catalog with Spark ML.

Labels come from the recorded ``pii_flag`` (true/yes/y/1 -> 1,
false/no/n/0 -> 0, anything else unlabelled).  Features are the tokens of the
column name (the whole lower-cased name plus its alphanumeric parts), the
data type and the security classification, hashed into a fixed number of
features, so that no token is left out however many there are.  A logistic regression gives ``pii_score``.
Training and scoring are distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.config import checkpoint_root
from lakeward.functions.columns import trim_spaces
from lakeward.operators.catalog import latest_snapshot

# Recorded flag values read as a yes or a no.
PII_YES = ("true", "yes", "y", "1")
PII_NO = ("false", "no", "n", "0")
FEATURES = 1 << 16


def pii_label(c: str = "pii_flag") -> Column:
    v = F.lower(trim_spaces(c))
    return F.when(v.isin(list(PII_YES)), 1.0).when(v.isin(list(PII_NO)), 0.0)


def feature_tokens() -> Column:
    name = F.lower(trim_spaces("column_name"))
    parts = F.filter(F.split(F.coalesce(name, F.lit("")), "[^a-z0-9]+"), lambda t: F.length(t) > 0)
    extra = F.array(
        F.concat(F.lit("name="), F.coalesce(name, F.lit("<null>"))),
        F.concat(F.lit("type="), F.coalesce(F.lower(trim_spaces("data_type")), F.lit("<null>"))),
        F.concat(F.lit("sec="), F.coalesce(F.lower(trim_spaces("security_classification")), F.lit("<null>"))),
    )
    return F.concat(F.transform(parts, lambda t: F.concat(F.lit("tok="), t)), extra)


def with_features(df: DataFrame) -> DataFrame:
    return df.withColumns({"__tokens": feature_tokens(), "label": pii_label()})


def is_held_out(c: str = "column_id", modulus: int = 5) -> Column:
    return (F.col(c) % modulus) == 0


@dataclass
class PiiClassifier:
    model: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(with_features(rows))
        p = vector_to_array(F.col("probability"))[1]
        return scored.withColumn("pii_score", p.cast("double")).withColumn("predicted_pii", F.col("pii_score") >= 0.5)


def train_pii_classifier(
    catalog: DataFrame, held_out: Column | None = None, model_dir: str | None = None
) -> PiiClassifier:
    """Fit on every labelled extract of the columns not held out.

    The fitted pipeline is saved to ``model_dir`` (default: a new folder under
    the session's checkpoint folder) and scoring uses the reloaded copy: a
    saved model can be reused by later runs, and it carries no training
    summary, whose reference to the session cannot be shipped to tasks.
    """
    held = held_out if held_out is not None else is_held_out()
    train = with_features(catalog).where(F.col("label").isNotNull() & ~held)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="__tokens", outputCol="features", binary=True, numFeatures=FEATURES),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    fitted = pipeline.fit(train)
    path = model_dir or f"{checkpoint_root(catalog.sparkSession)}/lakeward/models/pii-{uuid.uuid4().hex}"
    fitted.write().save(path)
    return PiiClassifier(PipelineModel.load(path))


def pii_column_scores(catalog: DataFrame) -> DataFrame:
    """``(column_id, pii_score, predicted_pii)`` for every current catalog column."""
    clf = train_pii_classifier(catalog)
    return clf.score(latest_snapshot(catalog)).select("column_id", "pii_score", "predicted_pii")


def held_out_quality(catalog: DataFrame, scores: DataFrame) -> tuple[float, float]:
    """Accuracy and ROC AUC on held-out columns whose current row has a label."""
    current = latest_snapshot(catalog).where(is_held_out()).withColumn("label", pii_label())
    judged = current.where(F.col("label").isNotNull()).select("column_id", "label").join(scores, "column_id")
    acc = judged.agg(F.avg((F.col("predicted_pii").cast("double") == F.col("label")).cast("double"))).first()[0]
    auc = BinaryClassificationEvaluator(rawPredictionCol="pii_score", labelCol="label").evaluate(judged)
    return float(acc or 0.0), float(auc)
