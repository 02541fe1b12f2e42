"""The PII classifier's held-out quality."""

from __future__ import annotations

from lakeward.operators.classifier import held_out_quality, pii_column_scores


def test_held_out_accuracy_and_auc(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/bronze_metadata.parquet")
    scores = pii_column_scores(catalog).cache()
    assert scores.count() == catalog.select("column_id").distinct().count()
    assert scores.where("pii_score < 0 OR pii_score > 1").count() == 0
    accuracy, auc = held_out_quality(catalog, scores)
    assert accuracy >= 0.80
    assert auc >= 0.80


def test_scoring_after_observed_writes(spark, sf0001):
    """Observed writes earlier in the session must not break model scoring."""
    from pyspark.sql import functions as F

    from lakeward.operators.rules import new_observation
    from lakeward.sources.tables import Warehouse

    obs = new_observation("rows")
    Warehouse.fresh(spark).publish(spark.range(10).observe(obs, F.count(F.lit(1)).alias("rows")), "observed")
    assert obs.get["rows"] == 10
    catalog = spark.read.parquet(f"{sf0001}/bronze_metadata.parquet")
    assert pii_column_scores(catalog).count() == catalog.select("column_id").distinct().count()
