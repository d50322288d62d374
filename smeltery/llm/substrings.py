"""Exact substring deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference is all preceding text: the documents with lower ids, plus its own prefix. That text
is split into blocks. A global index identifies the blocks that contain the start of a long factor, and only
those are joined to the document, which is then factorized greedily against their words. Factors of at least
``min_words`` words are the duplicate spans.

The index has two levels, so that very little unique text is shuffled. The first holds minimizers, roughly one
per eight words. The second holds only the ``min_words`` windows with a shared minimizer. Both pre-aggregate
each batch before the shuffle to limit skew: a passage shared by a third of all documents emits one row per
batch for its key. Hashes only select candidate blocks; nothing is removed unless the words match exactly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from smeltery.llm.batches import (
    TokenizedTexts,
    limit_batch_bytes,
    mix64,
    mark_run_starts,
    rolling_hashes,
)
from smeltery.llm.corpus import deduplicate_by_id
from smeltery.llm.expressions import words
from smeltery.operators.joins import lookup
from smeltery.sizing import get_shuffle_partitions

# Number of consecutive window start positions covered by each reference block.
BLOCK_WORDS = 64
# Length, in words, of the k-grams from which a window's minimizer is chosen.
GRAM_WORDS = 6
FACTOR_FIELDS = ("start", "length", "source_id", "source_start")

Factor = tuple[int, int, int, int]
Passage = tuple[int, int, list[bytes]]


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove each ``min_words``-word span that also starts earlier in ``docs`` (an integer ``doc_id``, ``text``).

    Words are split on ASCII whitespace and compared exactly. Earlier means a lower ``doc_id``, or a lower
    position in the same text. Matching uses the original input, so the first occurrence is kept. Returns the
    rows with the remaining ``text`` (formatting preserved), the original ``n_words``, ``n_removed`` and ``factors``:
    the disjoint removed spans, as ``start`` and ``length`` in words, plus ``source_id`` and ``source_start``.

    Null text stays null and has no words. Rows are deduplicated by id, keeping the text that sorts last. Rows
    with a null id cannot be ordered and pass through unchanged. Extra columns are preserved unless their names
    collide with an added column.
    """
    docs = deduplicate_by_id(docs).drop("n_words", "n_removed", "factors")
    passthrough = struct("*").dropFields("text").alias("others")
    packed = docs.select(col("doc_id").cast("long"), "text", passthrough)
    docs_with_id = packed.filter(isnotnull("doc_id"))
    # Three steps need the texts partitioned by id. They all read the same columns, so Spark reuses one shuffle.
    corpus = docs_with_id.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    )

    requests = _build_block_requests(
        corpus, _find_shared_minimizers(docs_with_id, min_words), min_words
    )
    requested_blocks = requests.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    blocks = corpus.join(requested_blocks, "doc_id", "left").mapInArrow(
        partial(_extract_blocks, min_words), "source_id long, block int, passage binary"
    )
    references = (
        lookup(requests, blocks, "source_id", "block")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("source_id", "block", "passage"))).alias(
                "reference"
            )
        )
    )
    factors_type = (
        f"array<struct<{', '.join(f'{name}: long' for name in FACTOR_FIELDS)}>>"
    )
    docs_without_id = packed.filter(isnull("doc_id")).withColumns(
        {
            "n_words": size(words(col("text"))).cast("long"),
            "factors": array().cast(factors_type),
        }
    )
    parsed = corpus.join(references, "doc_id", "left").mapInArrow(
        partial(_factorize_batches, min_words), docs_without_id.schema.toNullable()
    )
    n_removed = aggregate(
        "factors.length", lit(0).cast("long"), lambda acc, length: acc + length
    )
    input_cols = (
        name if name == "text" else col("others")[name].alias(name)
        for name in docs.columns
    )
    return parsed.unionByName(docs_without_id).select(
        *input_cols, "n_words", n_removed.alias("n_removed"), "factors"
    )


def factorize(
    doc_id: int, tokens: list[bytes], reference: list[Passage], min_words: int
) -> list[Factor]:
    """Find factors of at least ``min_words`` against passages ``(source_id, start, words)``, given in corpus order.

    A factor starts where a window matches an earlier one and extends as far as that passage matches. A plain
    greedy parse would miss a match that starts inside a factor and ends beyond it, so the search resumes with
    the windows that cross the factor's end.
    """
    first_seen: dict[int, tuple[int, int]] = {}
    for passage_idx, (_, _, passage) in enumerate(reference):
        for offset, key in enumerate(_hash_windows(passage, min_words)):
            first_seen.setdefault(key, (passage_idx, offset))

    factors, prev_end = [], 0
    for start, key in enumerate(_hash_windows(tokens, min_words)):
        if start + min_words <= prev_end or key not in first_seen:
            continue
        passage_idx, offset = first_seen[key]
        source_id, passage_start, passage = reference[passage_idx]
        if (source_id, passage_start + offset) >= (doc_id, start):
            continue
        length = 0
        max_length = min(len(tokens) - start, len(passage) - offset)
        while (
            length < max_length and tokens[start + length] == passage[offset + length]
        ):
            length += 1
        if length >= min_words:
            overlap = max(0, prev_end - start)
            factors.append(
                (
                    start + overlap,
                    length - overlap,
                    source_id,
                    passage_start + offset + overlap,
                )
            )
            prev_end = start + length
    return factors


def _find_shared_minimizers(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each document's ``minimizers`` that also occur elsewhere in the corpus."""
    entries = _batch_deterministically(docs.select("doc_id", "text")).mapInArrow(
        partial(_list_minimizers, min_words), "minimizer long, salt long, doc_id long"
    )
    entry_count = count("*").over(Window.partitionBy("minimizer", "salt"))
    shared = entries.withColumn("holders", entry_count).filter(
        "holders > 1 OR salt IS NOT NULL"
    )
    return shared.groupBy("doc_id").agg(collect_set("minimizer").alias("minimizers"))


def _build_block_requests(
    corpus: DataFrame, minimizers: DataFrame, min_words: int
) -> DataFrame:
    """List, per document, blocks (``source_id``, ``block``) with an earlier occurrence of each duplicate window."""
    entries = _batch_deterministically(
        corpus.join(minimizers, "doc_id", "left")
    ).mapInArrow(
        partial(_list_windows, min_words),
        "key long, doc_id long, known_source long, block int",
    )
    key_window = (
        Window.partitionBy("key")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        entries.select(
            "doc_id",
            "known_source",
            coalesce("known_source", first("doc_id").over(key_window)).alias(
                "source_id"
            ),
            first("block").over(key_window).alias("block"),
        )
        .filter("known_source IS NOT NULL OR source_id < doc_id")
        # Explicit null filters: if Spark inferred them for only one of the two consumers, it would compute this twice.
        .filter("doc_id IS NOT NULL AND source_id IS NOT NULL")
        .select("doc_id", "source_id", "block")
        .distinct()
    )


def _batch_deterministically(docs: DataFrame) -> DataFrame:
    """Sort within partitions so task retries form the same batches, since index entries depend on batch contents."""
    return docs.sortWithinPartitions("doc_id")


class _Windows:
    """All sliding windows of ``min_words`` words in a batch of documents, in corpus order."""

    def __init__(self, batch: pa.RecordBatch, min_words: int):
        batch = batch.select(["doc_id", "text"]).sort_by("doc_id")
        tokenized = TokenizedTexts(batch["text"])
        kgram_size = min(GRAM_WORDS, min_words)
        self._grams = rolling_hashes(tokenized.hashes(), kgram_size)
        self._width = min_words - kgram_size + 1
        self._starts = np.flatnonzero(tokenized.remaining() >= min_words)
        self.doc_ids = batch["doc_id"].to_numpy()[tokenized.rows[self._starts]]
        self.blocks = (tokenized.positions()[self._starts] // BLOCK_WORDS).astype(
            np.int32
        )

    def keys(self) -> np.ndarray:
        return rolling_hashes(self._grams, self._width)[self._starts].view(np.int64)

    def minimizers(self) -> np.ndarray:
        min_hashes = self._grams.copy()
        for offset in range(1, self._width):
            np.minimum(
                min_hashes[:-offset], self._grams[offset:], out=min_hashes[:-offset]
            )
        return min_hashes[self._starts].view(np.int64)


def _list_minimizers(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each minimizer once per batch for cross-batch matching, then salted rows for in-batch duplicates."""
    for batch in limit_batch_bytes(batches):
        windows = _Windows(batch, min_words)
        minimizers = windows.minimizers()
        is_run_start = mark_run_starts(minimizers, windows.doc_ids)
        minimizers = minimizers[is_run_start]
        doc_ids = windows.doc_ids[is_run_start]
        first_indices = _first_occurrence_indices(minimizers)
        counts = np.bincount(first_indices, minlength=len(first_indices))
        for salts, mask in (pa.nulls(len(first_indices), pa.int64()), counts > 0), (
            doc_ids,
            counts[first_indices] > 1,
        ):
            yield pa.record_batch(
                {"minimizer": minimizers, "salt": salts, "doc_id": doc_ids}
            ).filter(mask)


def _list_windows(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each candidate window's first occurrence per batch, then block requests for in-batch duplicates."""
    for batch in limit_batch_bytes(batches):
        windows = _Windows(batch, min_words)
        keys = windows.keys()
        first_indices = _first_occurrence_indices(keys)
        is_first = first_indices == np.arange(len(keys))
        is_shared = pc.is_in(
            windows.minimizers(), batch["minimizers"].flatten()
        ).to_numpy(zero_copy_only=False)
        mask = is_first & is_shared
        null_sources = pa.nulls(np.count_nonzero(mask), pa.int64())
        yield _build_index_batch(
            keys[mask], windows.doc_ids[mask], null_sources, windows.blocks[mask]
        )

        source_indices = first_indices[~is_first]
        local_matches = (
            windows.doc_ids[~is_first],
            windows.doc_ids[source_indices],
            windows.blocks[source_indices],
        )
        doc_ids, source_ids, blocks = (
            column[mark_run_starts(*local_matches)] for column in local_matches
        )
        match_keys = mix64(
            mix64(mix64(doc_ids.view(np.uint64)) + source_ids.view(np.uint64))
            + blocks.astype(np.uint64)
        )
        yield _build_index_batch(match_keys.view(np.int64), doc_ids, source_ids, blocks)


def _build_index_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["key", "doc_id", "known_source", "block"]
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))[codes]


def _extract_blocks(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"source_id": pa.int64(), "block": pa.int32(), "passage": pa.binary()}
    )
    for batch in limit_batch_bytes(batches):
        rows = []
        for doc in batch.select(["doc_id", "text", "blocks"]).drop_null().to_pylist():
            tokens = doc["text"].encode().split()
            for block in doc["blocks"]:
                passage = tokens[
                    block * BLOCK_WORDS : (block + 1) * BLOCK_WORDS + min_words - 1
                ]
                rows.append(
                    {
                        "source_id": doc["doc_id"],
                        "block": block,
                        "passage": b" ".join(passage),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _factorize_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    factors_type = pa.list_(pa.struct(dict.fromkeys(FACTOR_FIELDS, pa.int64())))
    for batch in limit_batch_bytes(batches):
        texts, word_counts, factors_per_doc = [], [], []
        for doc in batch.select(["doc_id", "text", "reference"]).to_pylist():
            encoded = (doc["text"] or "").encode()
            tokens = encoded.split()
            factors = (
                factorize(
                    doc["doc_id"],
                    tokens,
                    _merge_adjacent_blocks(doc["reference"]),
                    min_words,
                )
                if doc["reference"]
                else []
            )
            texts.append(
                _remove_spans(encoded, factors).decode() if factors else doc["text"]
            )
            word_counts.append(len(tokens))
            factors_per_doc.append(factors)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, batch["text"].type),
                "others": batch["others"],
                "n_words": pa.array(word_counts, pa.int64()),
                "factors": pa.array(factors_per_doc, factors_type),
            }
        )


def _merge_adjacent_blocks(blocks: list[dict]) -> list[Passage]:
    """Convert sorted blocks to passages, merging adjacent blocks so that a factor can span them."""
    passages: list[Passage] = []
    for block in blocks:
        start = block["block"] * BLOCK_WORDS
        tokens = block["passage"].split()
        prev_source_id, prev_start, prev_tokens = (
            passages[-1] if passages else (None, 0, [])
        )
        if prev_source_id == block["source_id"] and start <= prev_start + len(
            prev_tokens
        ):
            prev_tokens[start - prev_start :] = tokens
        else:
            passages.append((block["source_id"], start, tokens))
    return passages


def _hash_windows(tokens: list[bytes], window_size: int) -> Iterator[int]:
    return map(
        hash,
        zip(
            *(islice(tokens, offset, None) for offset in range(window_size)),
            strict=False,
        ),
    )


def _remove_spans(text: bytes, factors: list[Factor]) -> bytes:
    """Remove each factor's words and trailing whitespace. At the end of the text, strip preceding whitespace too."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
    offsets = np.append(np.flatnonzero(in_word & mark_run_starts(in_word)), len(text))
    segments, cursor = [], 0
    for start, length, _, _ in factors:
        segments.append(text[cursor : offsets[start]])
        cursor = offsets[start + length]
    return (
        b"".join(segments) + text[cursor:]
        if cursor < len(text)
        else b"".join(segments).rstrip()
    )
