"""A deployment environment, such as development or production, with all its data under one root directory."""

from pyspark.sql import SparkSession

from smeltery.sources.filesystem import FileSystem
from smeltery.sources.scratch import scratch_folder
from smeltery.sources.table import Table

LAYERS = ("bronze", "silver", "gold")

# Tables of the order line pipeline, across all layers.
BRONZE_LINES = "bronze_order_items"
FACT_TABLE = "silver_order_items"
GOLD_TABLE = "gold_daily_category_revenue"
LIVE_LINES = "silver_live_order_items"

# Cluster order line tables by order date, since corrections and Gold refreshes touch only a few dates.
LAYOUTS = dict.fromkeys(
    [FACT_TABLE, LIVE_LINES], {"cluster_by": ["order_date"], "sort_by": ["order_id"]}
)


class Environment:
    """Landing files, layers and stream checkpoints under one root::

    <root>/landing/<source>/
    <root>/bronze/bronze_<name>/    <root>/silver/silver_<name>/    <root>/gold/gold_<name>/
    <root>/checkpoints/<stream>/
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = FileSystem(spark, root)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Environment":
        """Create a temporary environment in the shared scratch directory that lasts until the application exits."""
        return cls(spark, scratch_folder(spark, "environment"))

    def exists(self) -> bool:
        """Return whether any layer exists under the root."""
        return any(self.storage.exists(f"{self.root}/{layer}") for layer in LAYERS)

    def create_layers(self, *layers: str) -> None:
        """Create the given layer directories (all three by default) if they do not exist."""
        for layer in layers or LAYERS:
            self.storage.make_folder(f"{self.root}/{layer}")

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet. The name must be prefixed with its layer."""
        layer = name.partition("_")[0]
        if layer not in LAYERS or not name.isidentifier():
            raise ValueError(
                f"{name!r} is no table name of the form <layer>_<name> with a layer from {LAYERS}"
            )
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.root}/{layer}/{name}", **LAYOUTS.get(name, {})
            )
        return self._tables[name]

    def tables(self) -> list[Table]:
        """List all existing tables, ordered by layer and name."""
        names = (
            name
            for layer in LAYERS
            for name in self.storage.folders(f"{self.root}/{layer}")
        )
        return [table for table in map(self.table, names) if table.latest().exists]

    def landing(self, source: str) -> str:
        """Return the landing directory for a source system's files."""
        return f"{self.root}/landing/{source}"

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint directory that stores a stream's progress between runs."""
        return f"{self.root}/checkpoints/{stream}"
