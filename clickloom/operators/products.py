"""Products: the dimension with its parsed status, the most clicked ones, and how often displays are clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import json as J
from clickloom.operators.categories import list_id


def product_status(products: DataFrame) -> DataFrame:
    """``product_id``, ``product_name`` and ``product_status`` read from ``extend_info``.

    Rows equal in ``product_id`` are copies and give one row. The status is
    the integer under ``product_status`` in the JSON text, written as a
    number or as text holding one; anything else (no key, ``{}``, cut-off or
    empty JSON, null) gives null.
    """
    status = J.int_text(J.member_text(J.parse(F.col("extend_info")), "product_status"))
    return products.dropDuplicates(["product_id"]).select(
        "product_id", "product_name", status.alias("product_status")
    )


def city_top_products(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most clicked products of each city with their name and status.

    Columns: ``city_id``, ``rank``, ``product_id``, ``product_name``, ``product_status``
    (0 or 1, else null), ``clicks``; ties go to the smaller product id. Clicks without a
    city are left out. Each task sends on at most ``n`` products of a city, and only the
    ranked ones meet the catalogue; those missing there keep their place.
    """
    clicks = actions.select("city_id", F.col("click_product_id").alias("product_id")).filter("city_id is not null and product_id <> -1")
    counts = clicks.groupBy("city_id", "product_id").agg(F.count(F.lit(1)).alias("clicks"))
    order = Window.partitionBy("city_id").orderBy(F.desc("clicks"), "product_id")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    status = F.col("product_status")
    named = top.join(product_status(products), "product_id", "left")
    return named.select("city_id", "rank", "product_id", "product_name", F.when(status.isin(0, 1), status).alias("product_status"), "clicks")


def product_click_through(displays: DataFrame) -> DataFrame:
    """Impressions, clicks and ``click_rate`` of every product in the ``display`` event table.

    An action of ``1`` is an impression and ``2`` a click; other rows, and those without a
    product, are left out. The rate is null without impressions, and can exceed 1, as a
    click needs no impression of its own.
    """
    action = F.col("action")
    counts = displays.filter(action.isin("1", "2") & F.col("goodsid").isNotNull()).groupBy("goodsid").agg(
        F.count_if(action == "1").alias("impressions"), F.count_if(action == "2").alias("clicks")
    )
    return counts.withColumn("click_rate", F.try_divide(F.col("clicks"), F.col("impressions")))


def related_products(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` others most often in the same order, with their names.

    Columns: ``product_id``, ``rank``, ``related_id``, ``related_name``, ``together`` (orders
    holding both) and ``share`` of all orders holding the product. Ties go to the smaller
    id. An order is a row with a non-empty product list; ids in a list count once, -1 never.

    Equal lists are counted before they are unfolded. A product is also paired with itself:
    that pair counts all its orders and always comes first, so each task sends on at most
    ``n + 1`` pairs of a product, and only ranked ones meet the catalogue.
    """
    lists = actions.filter(F.col("order_product_ids") != "").groupBy("order_product_ids").agg(F.count(F.lit(1)).alias("orders"))
    ids = F.array_distinct(F.transform(F.split("order_product_ids", ",", -1), list_id))
    baskets = lists.select(F.filter(ids, lambda i: i != -1).alias("ids"), "orders")
    pairs = baskets.select("ids", "orders", F.explode("ids").alias("product_id")).select("product_id", "orders", F.explode("ids").alias("related_id"))
    counts = pairs.groupBy("product_id", "related_id").agg(F.sum("orders").alias("together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), F.col("related_id") != F.col("product_id"), "related_id")
    ranked = counts.select("*", F.row_number().over(order).alias("place"), F.first("together").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("held")).filter(F.col("place") <= n + 1)
    names = products.dropDuplicates(["product_id"]).select(F.col("product_id").alias("related_id"), F.col("product_name").alias("related_name"))
    return ranked.filter("place > 1").join(names, "related_id", "left").select(
        "product_id", (F.col("place") - 1).alias("rank"), "related_id", "related_name", "together", (F.col("together") / F.col("held")).alias("share")
    )
