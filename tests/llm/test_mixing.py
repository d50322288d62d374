from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from smeltery.llm.mixing import mix_sources
from smeltery.session import temporary_settings
from tests.comparison import tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, TextGenerator

SOURCED = f"{DOCUMENTS_SCHEMA}, source string"
WEIGHTED = "source string, weight int"
WEIGHTS = {None: 2, "books": 3, "rare": 5, "web": 1}


@pytest.fixture
def docs(frame):
    generator = TextGenerator(7)
    sources = ["web"] * 60 + ["books"] * 22 + [None] * 20 + ["rare", "unweighted"]
    return frame(
        [
            (n, generator.text(generator.randint(1, 60)), source)
            for n, source in enumerate(sources)
        ],
        SOURCED,
    )


@pytest.fixture
def weights(frame):
    return frame(list(WEIGHTS.items()), WEIGHTED)


def test_quotas_match_sequential_sainte_lague_allocation(docs, weights, monkeypatch):
    monkeypatch.setattr("smeltery.llm.mixing.BLOCKS_PER_SOURCE", 1)
    monkeypatch.setattr("smeltery.llm.mixing.BIDS_PER_RUN", 16)
    source_sizes = Counter()
    block_counts = Counter()
    expected = Counter()
    for doc in docs.collect():
        source_sizes[doc.source] += len(doc.text.split())
    remaining_words = source_sizes.total()
    while True:
        eligible_sources = [
            source
            for source in WEIGHTS
            if 10 * block_counts[source] < 3 * source_sizes[source]
        ]
        next_source = max(
            eligible_sources,
            key=lambda source: Fraction(WEIGHTS[source], 2 * block_counts[source] + 1),
        )
        block_size = min(
            10, 3 * source_sizes[next_source] - 10 * block_counts[next_source]
        )
        if block_size > 2 * remaining_words:
            break
        expected[block_counts.total() // 25, next_source] += 1
        block_counts[next_source], remaining_words = (
            block_counts[next_source] + 1,
            remaining_words - block_size,
        )
    quotas = mix_sources(
        docs, weights, block_words=10, shard_blocks=25
    ).quotas.collect()
    assert {(quota.shard, quota.source): quota.blocks for quota in quotas} == expected


def test_sources_reach_targets_and_budget_above_cap_is_redistributed(docs, weights):
    mix = mix_sources(docs, weights)
    doc_stats = (
        mix.documents.select("row.source", "size", "source_size", "target", "taken")
        .toPandas()
        .fillna("none")
    )
    source_stats = doc_stats.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    words_per_weight = (
        source_stats["size"].sum() - 3 * source_stats["size"]["rare"]
    ) / 6
    assert source_stats.target.to_dict() == pytest.approx(
        {
            "rare": 3 * source_stats["size"]["rare"],
            "books": 3 * words_per_weight,
            "none": 2 * words_per_weight,
            "web": words_per_weight,
            "unweighted": 0,
        }
    )
    assert (source_stats.taken - source_stats.target).abs().max() <= 1
    epochs = (doc_stats.taken / doc_stats["size"]).groupby(doc_stats.source)
    assert epochs.max().max() == 3 and (epochs.max() - epochs.min()).max() <= 1

    original_texts = dict(tuples(docs, "doc_id", "text"))
    output_word_counts = Counter()
    for row in mix.texts().collect():
        assert row.text.split() == original_texts[row.doc_id].split()[: row.taken]
        output_word_counts[row.source or "none"] += row.taken
    assert output_word_counts == Counter(source_stats.taken.to_dict())


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, weights):
    def collect_sample(df, seed):
        mix = mix_sources(df, weights, shard_blocks=100, seed=seed)
        return tuples(mix.copies, "row.doc_id", "epoch", "taken", "shard")

    baseline = collect_sample(docs, 0)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            baseline
            == collect_sample(docs.repartition(5), 0)
            != collect_sample(docs, 1)
        )


def test_excess_budget_samples_every_edge_case_row_up_to_epoch_cap(odd_docs, frame):
    mix = mix_sources(
        odd_docs,
        frame([*WEIGHTS.items(), ("", 1), ("absent", 9)], WEIGHTED),
        budget_share=5,
    )
    assert tuples(mix.documents.where("taken = 3 * size").select("row.*")) == tuples(
        odd_docs
    )
    non_blank_df = odd_docs.where(col("text").rlike(r"\S")).drop("shard", "taken")
    assert tuples(mix.texts().where("epoch = 2"), *non_blank_df.columns) == tuples(
        non_blank_df
    )


def test_tables_without_words(no_docs, odd_docs, weights):
    assert mix_sources(no_docs, weights).texts().isEmpty()
    mix = mix_sources(odd_docs.where("doc_id = 1"), weights)
    assert tuples(mix.documents, "size", "target", "taken") == [(0, 0, 0)]
