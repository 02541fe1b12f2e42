"""Table publication, promotion and the daily refresh's failure handling."""

from __future__ import annotations

import pytest

from lakeward.plans import refresh
from lakeward.plans.validation import promote_layers
from lakeward.sources.tables import Warehouse, layer_of, read_tables

BRONZE = (
    "bronze_customers",
    "bronze_orders",
    "bronze_products",
    "bronze_payments",
    "bronze_billing_transactions",
    "bronze_metadata",
)


def test_publish_replaces_and_records_comment_and_properties(spark):
    wh = Warehouse.fresh(spark)
    wh.publish(spark.range(3), "t", layer="silver", comment="Three rows.", properties={"layer": "silver"})
    wh.publish(spark.range(5), "t", layer="silver", comment="Five rows.", properties={"layer": "silver"})
    assert wh.table("silver", "t").count() == 5
    assert wh.table_properties("silver", "t")["layer"] == "silver"
    assert wh.table_comment("silver", "t") == "Five rows."


def test_a_failed_write_keeps_the_previous_table(spark):
    from pyspark.sql import functions as F

    wh = Warehouse.fresh(spark)
    wh.publish(spark.range(3), "t")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error("boom")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.publish(bad, "t")
    assert wh.table(wh.work, "t").count() == 3


def test_layers_by_name():
    assert [layer_of(n) for n in ("bronze_x", "silver_x", "quarantine_x", "gold_x")] == ["bronze", "silver", "silver", "gold"]


def test_promotion_never_overwrites(spark, sf0001):
    wh = Warehouse.fresh(spark)
    for name, df in read_tables(spark, sf0001, ["bronze_customers"]).items():
        wh.publish(df, name)
    first = {r.table_name: (r.action, r.row_count) for r in promote_layers(wh, ["bronze_customers"]).collect()}
    wh.publish(spark.table(wh.qualified(wh.work, "bronze_customers")).limit(5), "bronze_customers")
    second = {r.table_name: (r.action, r.row_count) for r in promote_layers(wh, ["bronze_customers"]).collect()}
    assert first["bronze_customers"][0] == "copied"
    assert second["bronze_customers"] == ("kept", first["bronze_customers"][1])


def test_inventory_lists_tables_with_counts(spark):
    wh = Warehouse.fresh(spark)
    wh.publish(spark.range(4), "a")
    wh.publish(spark.range(2), "b")
    assert {r.table_name: r.row_count for r in wh.inventory().collect()} == {"a": 4, "b": 2}


def test_publish_refuses_to_replace_a_managed_table(spark):
    wh = Warehouse.fresh(spark)
    ns = wh.ensure(wh.work)
    spark.range(2).write.saveAsTable(f"`{ns}`.`managed`")
    with pytest.raises(ValueError, match="refusing"):
        wh.publish(spark.range(3), "managed")
    assert spark.table(f"`{ns}`.`managed`").count() == 2


def test_replacing_a_table_never_drops_its_entry(spark, monkeypatch):
    wh = Warehouse.fresh(spark)
    wh.publish(spark.range(3), "t")
    run = type(spark).sql
    said = []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: said.append(text) or run(self, text, *a, **k))
    wh.publish(spark.range(5), "t", comment="five rows")
    assert not any(text.startswith("DROP") for text in said)
    assert wh.table("work", "t").count() == 5
    assert wh.table_comment("work", "t") == "five rows"


def test_stored_tables_take_less_room_than_by_default(spark, tmp_path):
    import os

    wh = Warehouse.fresh(spark, str(tmp_path))
    rows = spark.range(0, 200_000, 1, 1).selectExpr("id", "concat('customer number ', id % 9973, ' of region ', id % 31) AS text")
    wh.publish(rows, "t")
    rows.write.parquet(f"{tmp_path}/plain")
    size = lambda folder: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))
    assert 0 < size(wh.root) < 0.8 * size(tmp_path / "plain")
    assert wh.table(wh.work, "t").count() == 200_000


def test_tables_are_promoted_side_by_side(spark, monkeypatch):
    import threading

    wh = Warehouse.fresh(spark)
    wh.publish_all({"bronze_a": spark.range(3), "silver_b": spark.range(4)})
    both, copy = threading.Barrier(2, timeout=60), Warehouse.copy_if_absent

    def together(self, *args):
        both.wait()
        return copy(self, *args)

    monkeypatch.setattr(Warehouse, "copy_if_absent", together)
    got = {(r.layer, r.table_name, r.action, r.row_count) for r in promote_layers(wh, ["bronze_a", "silver_b"]).collect()}
    assert got == {("bronze", "bronze_a", "copied", 3), ("silver", "silver_b", "copied", 4)}
