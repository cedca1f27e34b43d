"""Tests for the corpus pipeline, and for every query on empty tables and ID-only documents."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordersieve.llm import queries
from ordersieve.llm.__main__ import main
from ordersieve.llm.pretokens import TokenizerFile
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import materialize
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpora import assert_search_fits_on_all_documents


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "benchmark", "pages", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def blank_corpus(empty_corpus, sample_dir, tmp_path_factory) -> str:
    corpus_dir = shutil.copytree(
        empty_corpus, tmp_path_factory.mktemp("blank") / "corpus"
    )
    shutil.copyfile(f"{sample_dir}/benchmark.parquet", corpus_dir / "benchmark.parquet")
    schema = pq.read_schema(corpus_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist([{"doc_id": doc_id} for doc_id in range(20)], schema),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.corpus_languages,
        queries.benchmark_leaks,
        queries.near_duplicate_documents,
        queries.nearest_embeddings,
        queries.token_file_export,
        queries.url_verdicts,
        queries.suffix_tree_scores,
        queries.bpe_round_trip,
        queries.document_token_counts,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (queries.corpus_languages, ["language", "kept"], ("und", False)),
        (queries.benchmark_leaks, ["contaminated"], (False,)),
        (queries.near_duplicate_documents, ["n_shingles", "kept"], (0, True)),
        (queries.token_file_export, ["n_tokens"], (1,)),
        (queries.suffix_tree_scores, ["n_tokens", "n_known"], (1, 1)),
        (queries.bpe_round_trip, ["n_tokens"], (0,)),
        (queries.document_token_counts, ["n_bytes", "n_tokens"], (0, 0)),
    ],
)
def test_handles_id_only_documents(spark, blank_corpus, query, columns, expected):
    assert_same_rows(query(spark, blank_corpus).select(*columns), [expected] * 20)


def test_query_runs_from_cli(spark, blank_corpus, tmp_path):
    main(
        [
            "token_file_export",
            "--data-dir",
            blank_corpus,
            "--output",
            str(tmp_path),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 20 and any(
        tmp_path.glob("tokens/*.tokens")
    )


def test_each_stage_drops_only_expected_rows(spark, sample_dir):
    sample = read_table_rows(sample_dir, "documents")
    words = [
        word for row in sample if row["lang"] == "en" for word in row["text"].split()
    ][::7]
    clean_texts = [
        " ".join(words[start : start + 300]) for start in range(0, 6000, 300)
    ]
    item = read_table_rows(sample_dir, "benchmark")[0]["text"]
    dropped_by_stage = {
        "language_id": [None, "", "0123 4567", "Этот текст выдуман для проверки."],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[0],
            f"{clean_texts[1]} and a new ending",
        ],
        "decontamination": [" ".join([*words[7000:7200], item, *words[7200:7400]])],
        "bpe_encoding": [],
    }
    rows = [(text, "none") for text in clean_texts] + [
        (text, stage) for stage, texts in dropped_by_stage.items() for text in texts
    ]
    conflicting_columns = dict.fromkeys(
        ("kept", "leaks", "component_id", "n_tokens"), "mine"
    )
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": "web" if doc_id % 2 else None,
            "dropped_by": stage,
            **conflicting_columns,
        }
        for doc_id, (text, stage) in enumerate(rows)
    ]

    docs = spark.createDataFrame(pa.Table.from_pylist(records))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, records = materialize(stage(spark, docs, sample_dir)), [
            row for row in records if row["dropped_by"] != name
        ]
        assert docs.orderBy("doc_id").toArrow().to_pylist() == records
    encoded = (
        corpus_pipeline.encode(spark, docs, sample_dir).orderBy("doc_id").collect()
    )
    reference_tokenizer = TokenizerFile.load(queries.WORD_TOKENIZER).library()
    assert [row.token_ids for row in encoded] == [
        reference_tokenizer.encode(text).ids for text in clean_texts
    ]


def test_pipeline_retains_most_documents_without_duplicates(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents")
    retained_texts = [
        row.text
        for row in corpus_pipeline.run(spark, sample_dir)
        .join(documents, "doc_id")
        .collect()
    ]
    assert 0.85 * documents.count() < len(retained_texts) == len(set(retained_texts))


def test_decontamination_stage_fits_latent_space_on_all_input_documents(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"item_id": [1], "text": ["which bird cannot fly"]}),
        tmp_path / "benchmark.parquet",
    )
    assert_search_fits_on_all_documents(
        spark,
        lambda docs: corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path)),
    )
