"""Product jobs: the dimension, the most clicked products of each city, and click-through rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import logs as L
from clickloom.operators import products as P
from clickloom.plans import inputs


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with its status parsed from ``extend_info``."""
    return P.product_status(inputs.products(spark, data_dir))


def city_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked products of each city, with name and status."""
    return P.city_top_products(inputs.actions(spark, data_dir), inputs.products(spark, data_dir))


def product_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate of every product displayed in the app."""
    return P.product_click_through(L.typed_events(inputs.event_lines(spark, data_dir), "display"))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others most often bought in the same order."""
    return P.related_products(inputs.actions(spark, data_dir), inputs.products(spark, data_dir))
