"""Merge-on-read tables, for streams whose updates would otherwise rewrite every file.

Each batch appends new row revisions, and readers keep the latest revision per key. Compaction runs
only once the revisions reach a set fraction of the table size, so the amortized cost of a batch is
proportional to its size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from smeltery.sources.table import Table
from smeltery.sources.versions import Version

# Compact when revision bytes exceed this fraction of the largest write, which is the last compaction.
COMPACTION_THRESHOLD = 0.5


def compact_revisions_if_needed(
    table: Table, resolve: Callable[[DataFrame], DataFrame]
) -> Version:
    """Rewrite the table with its resolved rows if revisions exceed the threshold. Read results are unchanged."""
    latest = table.latest()
    largest_write_bytes = max((size for _, size in latest.folders.values()), default=0)
    if latest.size_in_bytes <= (1 + COMPACTION_THRESHOLD) * largest_write_bytes:
        return latest
    return table.commit(
        table.draft(
            latest, "FOLD", resolve(table.read(latest)), replaces=latest.folders
        )
    )
