"""Read access to the Silver layer, either from stored tables or derived on the fly from raw tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from smeltery.environment import FACT_TABLE, Environment
from smeltery.plans.silver.assortment import LOOKUP_COLUMNS, Assortment
from smeltery.plans.silver.dimensions import CONFORMERS, conform_product_codes
from smeltery.plans.silver.lines import current_lines
from smeltery.sources.raw import declared_columns, read_raw
from smeltery.sources.table import Table


class Silver(ABC):
    """Read interface to the Silver layer for quality checks, reports and models."""

    @abstractmethod
    def raw(self, name: str) -> DataFrame:
        """Return the raw source rows of a Silver table: order_items, orders or a dimension."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return the named dimension: brands, categories, dates, products or customers."""

    @abstractmethod
    def lines(self, *columns: str) -> DataFrame:
        """Return the given columns of the fact table, which has one row per order and item number."""

    @abstractmethod
    def line_scan(self) -> DataFrame:
        """Return the scan underlying :meth:`lines`, for cheap size estimation."""

    def assortment(self) -> Assortment:
        """Return the dimensions used to look up a product's brand and category."""
        return Assortment(*map(self.dimension, Assortment._fields))


class StoredSilver(Silver):
    """Silver layer backed by the tables that the nightly job maintains in an environment."""

    def __init__(self, env: Environment):
        self.env = env
        self._assortment_tables = [
            env.table(f"silver_{name}") for name in Assortment._fields
        ]

    def raw(self, name: str) -> DataFrame:
        bronze = self.env.table(f"bronze_{name}").read()
        return bronze.select(
            *(
                column
                for column in declared_columns(f"raw_{name}")
                if column in bronze.columns
            )
        )

    def dimension(self, name: str) -> DataFrame:
        return self.env.table(f"silver_{name}").read()

    def lines(self, *columns: str) -> DataFrame:
        return self.line_scan().select(*columns)

    def line_scan(self) -> DataFrame:
        return self.env.table(FACT_TABLE).read()

    def assortment_versions(self) -> dict[str, int]:
        """Return the latest version number of each assortment table."""
        return {table.name: table.latest().number for table in self._assortment_tables}

    def assortment_at(self, version_numbers: Mapping[str, int]) -> Assortment | None:
        """Return the assortment as of earlier :meth:`assortment_versions`, or None if any is no longer readable."""
        versions = [
            table.version_named_in(version_numbers) for table in self._assortment_tables
        ]
        if not all(version.exists for version in versions):
            return None
        return Assortment(*map(Table.read, self._assortment_tables, versions))


class DerivedSilver(Silver):
    """Silver layer computed on the fly from a directory of raw tables, with the same rows as the stored layer."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, f"raw_{name}")

    def dimension(self, name: str) -> DataFrame:
        return CONFORMERS[name](self.raw(name))

    def assortment(self) -> Assortment:
        product_codes = conform_product_codes(self.raw("products"))
        return Assortment(
            product_codes, self.dimension("brands"), self.dimension("categories")
        )

    def lines(self, *columns: str) -> DataFrame:
        lookup_columns = [name for name in columns if name in LOOKUP_COLUMNS]
        if not lookup_columns:
            return current_lines(self.raw("order_items"), columns).select(*columns)
        lines = current_lines(self.raw("order_items"), [*columns, "product_id"])
        return self.assortment().enrich(lines, lookup_columns).select(*columns)

    def line_scan(self) -> DataFrame:
        return self.raw("order_items")


def open_silver(spark: SparkSession, location: str) -> Silver:
    """Open the stored layer if ``location`` is an environment root; otherwise derive it from the raw tables there."""
    env = Environment(spark, location)
    return StoredSilver(env) if env.exists() else DerivedSilver(spark, location)
