"""The category lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def translate_categories(
    products: DataFrame,
    lookup: DataFrame,
    slug_col: str = "product_category_name",
    name_col: str = "product_category_name_english",
) -> DataFrame:
    """Replace each product's category slug by its English name.

    ``lookup`` must already hold one row per slug. The slug is matched
    exactly; a missing, unknown or untranslated slug becomes NULL and the
    original slug is never kept.
    """
    small = lookup.select(F.col(slug_col).alias("_slug"), F.col(name_col).alias("_name"))
    joined = products.join(small, products[slug_col] == small["_slug"], "left")
    return joined.withColumn(slug_col, F.col("_name")).drop("_slug", "_name")
