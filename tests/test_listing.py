"""Landing many small files does not start a task for each of them."""

from __future__ import annotations

from lakeward.sources.schemas import bronze_schema
from lakeward.sources.tables import Warehouse
from lakeward.streaming import jobs


def test_landing_lists_many_files_in_few_tasks(spark, tmp_path, monkeypatch):
    names = bronze_schema("bronze_orders").fieldNames()
    for i in range(60):
        (tmp_path / f"day{i}").mkdir()
        # Made-up orders, one per file.
        (tmp_path / f"day{i}" / "orders.csv").write_text(",".join(names) + f"\n{i}" + "," * (len(names) - 1) + "\n")
    before = spark.conf.get(jobs.LISTING_TASKS, None)
    during = []
    wait = jobs.run_until_idle
    monkeypatch.setattr(jobs, "run_until_idle", lambda query: (during.append(spark.conf.get(jobs.LISTING_TASKS)), wait(query)))
    landed = jobs.stream_land_orders(Warehouse.fresh(spark), f"{tmp_path}/*")
    assert sorted(r.order_id for r in landed.collect()) == list(range(60))
    assert int(during[0]) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(jobs.LISTING_TASKS, None) == before
