"""Dimension lookups that enrich order lines with each product's brand and category."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from smeltery.operators.joins import lookup
from smeltery.session import run_concurrently
from smeltery.sources.scratch import materialize

LOOKUP_COLUMNS = ("brand_code", "category_code", "brand_name", "category_name")


class Assortment(NamedTuple):
    """The conformed product, brand and category dimensions, each with one row per key."""

    products: DataFrame
    brands: DataFrame
    categories: DataFrame

    def enrich(
        self, df: DataFrame, columns: Sequence[str] = LOOKUP_COLUMNS
    ) -> DataFrame:
        """Add brand and category columns by ``product_id`` without dropping or duplicating rows."""
        return self.with_names(self.with_codes(df), columns)

    def catalog(self) -> DataFrame:
        """Return every ``product_id`` with all the columns that :meth:`enrich` adds."""
        return self.with_names(self._codes())

    def materialized(self) -> "Assortment":
        """Return a materialized copy so derived dimensions are not recomputed for each load."""
        return Assortment(
            *run_concurrently(
                self.products.sparkSession, *(partial(materialize, df) for df in self)
            )
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Join the product dimension, which may be too large to broadcast. First step of :meth:`enrich`."""
        return lookup(df, self._codes(), "product_id")

    def with_names(
        self, df: DataFrame, columns: Sequence[str] = LOOKUP_COLUMNS
    ) -> DataFrame:
        """Join the small brand and category dimensions on their codes. Second step of :meth:`enrich`."""
        if "brand_name" in columns:
            df = lookup(
                df, self.brands.select("brand_code", "brand_name"), "brand_code"
            )
        if "category_name" in columns:
            df = lookup(
                df,
                self.categories.select("category_code", "category_name"),
                "category_code",
            )
        return df.drop(*(name for name in LOOKUP_COLUMNS if name not in columns))

    def _codes(self) -> DataFrame:
        return self.products.select("product_id", "brand_code", "category_code")
