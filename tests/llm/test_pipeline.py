import pytest

import corpus_pipeline
from smeltery.sources.scratch import materialize
from tests.comparison import tuples
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    COLLIDING_COLUMNS,
    LABELS_SCHEMA,
    EDGE_CASE_SCHEMA,
    TextGenerator,
    make_edge_case_documents,
)


@pytest.fixture
def write_corpus(frame, tmp_path):
    def write(
        documents: list[tuple], labels: list[tuple], benchmark: list[tuple]
    ) -> str:
        frame(documents, EDGE_CASE_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame(labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
        frame(benchmark, BENCHMARK_SCHEMA).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_only_expected_documents(spark, write_corpus):
    generator = TextGenerator(17)
    clean_texts = {doc_id: generator.text(150) for doc_id in range(100, 200)}
    question = generator.text(30)
    # The insults are synthetic test data.
    toxic_texts = {
        doc_id: f"{generator.text(80)} stupid idiot" for doc_id in range(200, 220)
    }
    injected_texts = {
        300: f"{generator.text(80)} s t u p i d 1d10t",
        301: " ".join(generator.edited(clean_texts[100].split(), 1)),
        302: f"own start {clean_texts[101][:400].rpartition(' ')[0]} own end",
        303: " ".join(clean_texts[102].split()[:60]),
        304: f"{generator.text(80)} {question.upper()}",
    }
    texts = clean_texts | toxic_texts | injected_texts
    rows = [
        (
            doc_id,
            text,
            "aa",
            f"s{doc_id % 2}",
            len(text),
            *range(len(COLLIDING_COLUMNS)),
        )
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        rows + make_edge_case_documents(),
        [(n, 1, int(n in toxic_texts)) for n in clean_texts | toxic_texts],
        [(1, question)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages,
        [{*toxic_texts, 300}, {301, 2**63 - 1}, {303}, {304}],
        strict=True,
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert {
            doc_id
            for (doc_id,) in set(tuples(input_df, "doc_id"))
            - set(tuples(docs_df, "doc_id"))
        } == removed_ids
    retained_texts = dict(
        tuples(
            docs_df.filter("doc_id BETWEEN 100 AND 999 AND n_chars = length(text)"),
            "doc_id",
            "text",
        )
    )
    assert retained_texts == clean_texts | {302: "own start own end"}

    filtered_word_count = sum(
        len(text.encode().split()) for (text,) in tuples(docs_df, "text") if text
    )
    mixed_word_count = sum(
        len(text.encode().split())
        for (text,) in tuples(mix_stage(spark, docs_df, data_dir), "text")
    )
    assert mixed_word_count == pytest.approx(filtered_word_count, rel=0.001)


def test_empty_corpus_returns_empty_mix(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [], [])).isEmpty()
