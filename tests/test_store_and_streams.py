"""Versioned tables, and streams that restart after a crash or with a new checkpoint, on rows built here."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import fixture
import pytest

from vitrine.plans import customers, sellers
from vitrine.sources.store import TableStore, shared_root


def test_publishing_replaces_without_deleting(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.write("t", spark.range(3))
    second = store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    local = lambda uri: uri.removeprefix("file:")
    assert os.path.isdir(local(first)) and os.path.isdir(local(second))
    assert store.path("t") == second


def test_unpublished_folder_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    spark.range(7).write.parquet(f"{scratch}/t/vcrashed")
    assert store.path("t") is None
    store.write("t", spark.range(2), version="000000000001")
    assert store.read("t").count() == 2


ORDER_COLUMNS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                 "order_approved_at string, order_delivered_carrier_date timestamp_ntz, "
                 "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
ITEM_COLUMNS = ("order_id string, order_item_id int, product_id string, seller_id string, "
                "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)")
PAY_COLUMNS = ("order_id string, payment_sequential int, payment_type string, payment_installments int, "
               "payment_value decimal(18,2)")


def _order(spark, order_id, customer_id, day):
    row = (order_id, customer_id, "delivered", datetime(2018, 1, day, 12), None, None, None, None)
    return spark.createDataFrame([row], ORDER_COLUMNS)


def _item(spark, order_id, product_id, price):
    return spark.createDataFrame([(order_id, 1, product_id, "s1", None, Decimal(price), Decimal("0.00"))], ITEM_COLUMNS)


VALUES = "customer string, no_of_orders long, paid decimal(38,2), payment_rows long"


def test_a_cluster_needs_a_shared_folder():
    session = lambda master, warehouse, folder=None: SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getConf=lambda: {"spark.checkpoint.dir": folder} if folder else {}),
        conf={"spark.sql.warehouse.dir": warehouse},
    )
    assert shared_root(session("local[4]", "file:/tmp/warehouse")) == "file:/tmp/warehouse"
    assert shared_root(session("yarn", "hdfs://name/warehouse/")) == "hdfs://name/warehouse"
    assert shared_root(session("yarn", "/local", "/mnt/shared")) == "/mnt/shared"
    for warehouse in ("file:/home/warehouse", "/home/warehouse"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_root(session("spark://host:7077", warehouse))


def _forget_last_commit(checkpoint: str) -> None:
    """What a crash leaves behind that strikes after results were published: the batch counts as unfinished."""
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
