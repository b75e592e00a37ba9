"""Jobs over a source folder reuse a stored fact table built from the same
input files, and give the same rows either way."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from rebound.operators import marts, staging
from rebound.plans import jobs
from rebound.plans.warehouse import WAREHOUSE_CONF, read_sources, source_store
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_reuse_the_stored_fact(spark):
    src = data_dir("odd")
    s = read_sources(spark, src)
    built = staging.stg_order_items(
        s["order_items"], s["customer_orders"], s["products"], s["users"]
    )
    expected = Counter(tuple(r) for r in marts.return_flag_conflicts(built).collect())

    jobs.stg_order_items(spark, src)
    report = jobs.return_flag_conflicts(spark, src)
    plan = _plan(report)
    assert "stg_order_items" in plan
    assert "Join" not in plan
    assert Counter(tuple(r) for r in report.collect()) == expected


def test_landing_and_fact_are_reused_for_the_same_inputs(spark):
    src = data_dir("odd")
    first = jobs.ensure_landing(spark, src)
    assert jobs.ensure_landing(spark, src) == first
    fact_path = jobs.ensure_fact_table(spark, src)
    assert jobs.ensure_fact_table(spark, src) == fact_path
    loaded = jobs.load_landing_table(spark, src, "products")
    source = read_sources(spark, src)["products"].select(*loaded.columns)
    assert Counter(tuple(r) for r in loaded.collect()) == Counter(tuple(r) for r in source.collect())


def test_a_load_exports_only_its_own_table(spark, scratch_dir):
    src = data_dir("odd")
    previous = spark.conf.get(WAREHOUSE_CONF, None)
    spark.conf.set(WAREHOUSE_CONF, scratch_dir)
    try:
        products = jobs.ensure_landing(spark, src, ["products"])
        assert list(products) == ["products"]
        assert [e.table_name for e in source_store(spark, src).log()] == ["landing.products"]
        every = jobs.ensure_landing(spark, src)
        assert len(every) == 4
        assert every["products"] == products["products"]
    finally:
        spark.conf.unset(WAREHOUSE_CONF) if previous is None else spark.conf.set(WAREHOUSE_CONF, previous)


def test_product_texts_are_not_sent_to_the_other_lookups(spark, tables):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sent = [node for node in _plan(staging.stg_order_items(*tables, detect_skew=False)).split("\n\n") if "hashpartitioning(user_id" in node]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sent
    assert not any("product_name" in node for node in sent)
