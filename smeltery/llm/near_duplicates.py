"""Near-duplicate detection using min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the minimum and the maximum shingle of two sets each match with a probability
equal to the sets' Jaccard similarity, so a signature needs half as many permutations as plain MinHash. Documents
that match on a whole band of the signature share an LSH bucket and are then compared on their full shingle sets.

Candidate pairs are never enumerated. Documents with identical sets are deduplicated first. The rest are partitioned
into bounded-size blocks by *pivot*, the most central document they share a bucket with. Each task
compares one block and its pivot, and returns only a spanning forest. This resolves a group of any size in
linear time, provided it is connected through its pivot. If a bucket still has unresolved documents in
two blocks, they are compared in a second, cross-block pass, so no candidate is missed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.batches import (
    TokenizedTexts,
    limit_batch_bytes,
    mix64,
    mark_run_starts,
)
from smeltery.llm.corpus import materialize_for_join, deduplicate_by_id, without
from smeltery.operators.graph import component_roots
from smeltery.operators.joins import lookup, matching
from smeltery.sizing import get_shuffle_partitions
from smeltery.sources.scratch import materialize

# Approximate per-block limits on document count and text size. A task compares at most two blocks.
BLOCK_DOCUMENTS = 1000
BLOCK_BYTES = 2 * 2**20
# Number of cells of the document-by-shingle matrix to multiply at a time.
MATRIX_CELLS = 2**21


class MinMaxHasher:
    """Computes shingle sets, signatures and exact similarities for one batch of texts at a time.

    A shingle set holds the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter text has
    one shingle, and a text with no words has none. Two sets are linked if their Jaccard similarity is at least
    ``min_percent``. A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_size) **
    bands``: with the defaults, 6 in 100,000 at 0.8 and 3 in 10 million at 0.85.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        min_percent: int = 80,
        bands: int = 32,
        band_size: int = 6,
        seed: int = 0,
    ):
        if bands * band_size % 2:
            raise ValueError(
                "each permutation gives two values, so bands * band_size must be even"
            )
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        self.bands = bands
        masks, factors = np.random.default_rng(seed).integers(
            2**32, size=(2, bands * band_size // 2), dtype=np.uint32
        )
        self._permutations = list(zip(masks, factors | 1, strict=True))

    def sketch(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's shingle count, a 128-bit digest of its shingle set, and its LSH buckets."""
        words = TokenizedTexts(pc.ascii_lower(docs["text"]))
        rows, columns = self._shingles(words, words.hashes())
        hashes = np.zeros(len(rows), np.uint64)
        for column in columns:
            hashes = mix64(hashes) + column
        for doc_hashes in np.split(hashes, np.flatnonzero(mark_run_starts(rows))[1:]):
            doc_hashes.sort()
        is_distinct = mark_run_starts(rows, hashes)
        rows = rows[is_distinct]
        hashes = mix64(hashes[is_distinct])
        offsets = np.flatnonzero(mark_run_starts(rows))

        digests = np.zeros((2, len(docs)), np.uint64)
        buckets = np.zeros((len(docs), self.bands), np.uint64)
        digests[:, rows[offsets]] = np.add.reduceat(hashes, offsets), np.add.reduceat(
            mix64(hashes), offsets
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for values in np.split(
            self.signatures(hashes, offsets), 2 * len(self._permutations) // self.bands
        ):
            keys = mix64((keys << 32 | keys >> 32) ^ values)
        buckets[rows[offsets]] = keys.T
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": np.bincount(rows, minlength=len(docs)),
                "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
                "digest_high": digests[0].view(np.int64),
                "digest_low": digests[1].view(np.int64),
                "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
            }
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each permutation's min and max, with one column per set. Sets start at ``offsets`` in ``hashes``."""
        keys = (hashes >> 32).astype(np.uint32)
        extrema = []
        for mask, factor in self._permutations:
            permuted = (keys ^ mask) * factor
            extrema += [
                np.minimum.reduceat(permuted, offsets),
                np.maximum.reduceat(permuted, offsets),
            ]
        return np.stack(extrema)

    def spanning_forest(self, docs: pa.Table) -> pa.Table:
        """Drop ``text`` and add ``root``, the minimum id in each document's connected component within ``docs``."""
        docs = docs.sort_by("doc_id")
        intersections = self._intersections(docs["text"].combine_chunks())
        sizes = intersections.diagonal()
        roots = np.full(len(docs), -1)
        for root in range(len(docs)):
            if roots[root] >= 0:
                continue
            roots[root], stack = root, [root]
            while stack:
                row = stack.pop()
                is_similar = 100 * intersections[row] >= self.min_percent * (
                    sizes + sizes[row] - intersections[row]
                )
                neighbors = np.flatnonzero(is_similar & (roots < 0))
                roots[neighbors] = root
                stack.extend(neighbors)
        return docs.drop_columns("text").append_column(
            "root", docs["doc_id"].take(roots)
        )

    def _intersections(self, texts: pa.Array) -> np.ndarray:
        """Count the shingles shared by every pair of texts. Compares words rather than hashes, so counts are exact."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        rows, columns = self._shingles(words, words.codes + 1)
        shingles = np.zeros(len(rows), np.int64)
        for column in columns:
            shingles = (
                pa.array(shingles << 32 | column)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        cells = np.sort(shingles * len(texts) + rows)
        shingles, rows = np.divmod(cells[mark_run_starts(cells)], len(texts))
        sizes = np.bincount(rows, minlength=len(texts))

        is_shared = np.bincount(shingles)[shingles] > 1
        shingles = np.cumsum(mark_run_starts(shingles[is_shared])) - 1
        rows = rows[is_shared]
        intersections = np.zeros((len(texts), len(texts)))
        width = max(1, MATRIX_CELLS // len(texts))
        splits = np.flatnonzero(mark_run_starts(shingles // width))[1:]
        for chunk_rows, chunk_cols in zip(
            np.split(rows, splits), np.split(shingles % width, splits), strict=True
        ):
            matrix = np.zeros((len(texts), chunk_cols.max(initial=0) + 1), np.float32)
            matrix[chunk_rows, chunk_cols] = 1
            intersections += matrix @ matrix.T
        np.fill_diagonal(intersections, sizes)
        return intersections

    def _shingles(
        self, words: TokenizedTexts, values: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each shingle's row index and one array of values per word position, zero-padded for short texts."""
        remaining = words.remaining()
        starts = np.flatnonzero(
            (remaining >= self.shingle_words) | (words.positions() == 0)
        )
        offsets = range(self.shingle_words)
        return words.rows[starts], [
            np.where(remaining[starts] > n, values.take(starts + n, mode="clip"), 0)
            for n in offsets
        ]


def near_duplicate_groups(
    docs: DataFrame, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Group ``docs`` (an integer ``doc_id``, ``text``) into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the group) and ``kept`` (whether
    the document has that id). Null or empty text matches nothing. Rows that share an id are deduplicated,
    keeping the text that sorts last. Rows with a null id belong to no group and are kept. Other columns are
    ignored.
    """
    return _groups(
        deduplicate_by_id(docs.select("doc_id", "text")), hasher or MinMaxHasher()
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_id(docs)
    return without(docs, _groups(docs, hasher or MinMaxHasher()).filter("NOT kept"))


def _groups(docs: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    digest_cols = ("digest_high", "digest_low")
    schema = "doc_id long, n_shingles long, n_bytes long, digest_high long, digest_low long, buckets array<long>"
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: map(hasher.sketch, limit_batch_bytes(batches)), schema
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        valid_sketches.groupBy(*digest_cols).agg(F.min("doc_id").alias("node"))
    )

    members = _assign_bucket_blocks(
        valid_sketches.join(
            representatives.selectExpr("node AS doc_id"), "doc_id", "left_semi"
        )
    )
    assignments = materialize(members.select("doc_id", "pivot", "block").distinct())
    candidates = materialize(
        matching(texts, materialize_for_join(assignments.select("doc_id")), "doc_id")
    )
    pivots = assignments.selectExpr("pivot AS doc_id", "pivot", "block")
    block_roots = materialize(
        _compare(
            assignments.union(pivots).distinct(), ["pivot", "block"], candidates, hasher
        )
    )
    cross_block_roots = _compare(
        _find_pending_block_pairs(members, block_roots),
        ["low", "high"],
        candidates,
        hasher,
    )

    edges = (
        block_roots.select("doc_id", "root")
        .union(cross_block_roots.select("doc_id", "root"))
        .toDF("source", "target")
    )
    groups = representatives.join(component_roots(edges), "node", "left")
    component = when(isnotnull("doc_id"), coalesce("root", "node", "doc_id"))
    return lookup(sketches.drop("buckets"), groups, *digest_cols).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _assign_bucket_blocks(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared ``bucket``, with the document's assigned ``pivot`` and ``block``."""
    entries = sketches.select("doc_id", "n_bytes", explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    doc_window = Window.partitionBy("doc_id")
    members = materialize(
        entries.join(shared_buckets, "bucket").withColumn(
            "centrality", F.sum("count").over(doc_window)
        )
    )

    bucket_pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id")).alias("best")
    )
    doc_pivots = materialize(
        lookup(members, bucket_pivots, "bucket")
        .groupBy("doc_id", "n_bytes")
        .agg(
            F.max("best")["doc_id"].alias("pivot"),
            collect_list("bucket").alias("buckets"),
        )
    )
    effective_bytes = F.sum(greatest("n_bytes", lit(BLOCK_BYTES // BLOCK_DOCUMENTS)))
    block_counts = doc_pivots.groupBy("pivot").agg(
        ceil(effective_bytes / BLOCK_BYTES).alias("blocks")
    )
    block = pmod(xxhash64("doc_id"), "blocks")
    assignments = materialize(
        lookup(doc_pivots, block_counts, "pivot").select(
            "doc_id", "pivot", block.alias("block"), "buckets"
        )
    )
    return assignments.select(
        "doc_id", "pivot", "block", explode("buckets").alias("bucket")
    )


def _find_pending_block_pairs(members: DataFrame, block_roots: DataFrame) -> DataFrame:
    """Return each document with the block pairs (``low``, ``high``) in which it still has candidates to compare.

    A bucket's core consists of members already connected to the same pivot, so comparisons between them are skipped.
    """
    pivot_root = F.max(when(col("doc_id") == col("pivot"), col("root")))
    connected = block_roots.withColumn(
        "reaches", col("root") == pivot_root.over(Window.partitionBy("pivot", "block"))
    )
    connected = connected.filter("reaches").select("doc_id", "pivot").distinct()
    with_pivot_counts = lookup(connected, connected.groupBy("pivot").count(), "pivot")
    core_candidates = with_pivot_counts.select(
        "doc_id", "pivot", struct("count", "pivot").alias("claim")
    )
    members = materialize(members.join(core_candidates, ["doc_id", "pivot"], "left"))

    block_key = struct("pivot", "block")
    bucket_stats = members.groupBy("bucket").agg(
        F.max("claim").alias("core"),
        (F.min(block_key) != F.max(block_key)).alias("split"),
    )
    is_core = coalesce(col("claim") == col("core"), lit(False))
    members = materialize(
        lookup(members, bucket_stats.filter("split"), "bucket")
        .filter("split")
        .select("doc_id", "bucket", block_key.alias("place"), is_core.alias("is_core"))
    )
    other_blocks = members.groupBy("bucket", col("place").alias("other")).agg(
        F.min("is_core").alias("all_core")
    )
    probes = members.withColumn(
        "all_core", expr("explode(IF(is_core, array(false), array(false, true)))")
    )
    pairs = probes.join(other_blocks, ["bucket", "all_core"]).filter("place != other")
    return pairs.selectExpr(
        "doc_id", "least(place, other) AS low", "greatest(place, other) AS high"
    ).distinct()


def _compare(
    seats: DataFrame, keys: list[str], texts: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Group the document assignments in ``seats`` by ``keys`` and add each one's component ``root`` in its group."""
    schema = seats.withColumn("root", col("doc_id")).schema
    assigned_docs = lookup(seats, texts, "doc_id").repartition(
        get_shuffle_partitions(seats.sparkSession), *keys
    )
    return assigned_docs.groupBy(*keys).applyInArrow(
        lambda docs: hasher.spanning_forest(docs), schema.toNullable()
    )
