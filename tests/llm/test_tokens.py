"""Tests for BPE, token counts and token files, using the tokenizers library as the reference."""

import hashlib
import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersieve.llm import bpe, elias_fano, queries
from ordersieve.llm.pretokens import CachedEncoder, TokenizerFile
from ordersieve.llm.token_counts import count_tokens, build_length_table
from ordersieve.llm.token_files import TokenFile, read_token_files, write_token_files
from ordersieve.llm.words import Sequences
from ordersieve.sources.tables import create_literal_df
from tests.compare import assert_same_rows, get_physical_plan, read_table_rows
from tests.faults import losing_shuffle_output
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

FRAGMENTS = [
    *" \t\n\r'.,!$aAsZ1é\u00a0\u0085\u2028\u3000\u0301<|",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "a" * 40,
]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer(request) -> TokenizerFile:
    return TokenizerFile.load(request.param)


def get_reference_token_ids(tokenizer: TokenizerFile, texts) -> list[list[int]]:
    encodings = tokenizer.library().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_codec_matches_reference_on_arbitrary_input(tokenizer):
    codec = bpe.Codec(tokenizer)
    reference = tokenizer.library()
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
    ).map("".join)

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(text_strategy, min_size=1),
        st.lists(st.integers(0, 300) | st.integers(49_400, 50_300)),
    )
    def assert_matches_reference(texts, ids):
        encoded = codec.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert (
                encoded.of(i).tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )
        decoded = codec.decode(
            Sequences(np.array(ids, np.int32), np.array([0, len(ids)]))
        )
        assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]

    assert_matches_reference()


def test_round_trip_handles_edge_cases_and_overwrites_existing_columns(
    spark, tokenizer
):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(0)}
    )
    reference = tokenizer.library()
    ids = get_reference_token_ids(tokenizer, EDGE_CASE_TEXTS)
    expected = [
        (*row, ids[row[0]], reference.decode(ids[row[0]], False))
        for row in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), expected)
    assert_same_rows(bpe.round_trip(docs_df, tokenizer).drop("n_tokens"), expected)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    encoded_df = create_literal_df(
        spark, [(None,), ([],), ([None, -1, 0, 99_999],)], "token_ids array<int>"
    )
    assert_same_rows(
        bpe.decode(encoded_df, tokenizer).select("decoded"), [("",), ("",), ("!",)]
    )


def test_full_cache_evicts_newest_entries_without_changing_results():
    cache_misses = []

    def encode_as_lengths(pretokens: list[str]) -> Sequences:
        cache_misses.extend(pretokens)
        return Sequences(
            np.array(list(map(len, pretokens))), np.arange(len(pretokens) + 1)
        )

    encoder = CachedEncoder(encode_as_lengths, capacity=2)
    results = [
        encoder.encode(pa.array([text])).values.tolist()
        for text in ("one two two", "one", "three", "one two")
    ]
    assert results == [[3, 4, 4], [3], [5], [3, 4]] and cache_misses == [
        "one",
        " two",
        "three",
        " two",
    ]


def test_rejects_tokenizer_without_pre_tokenizer(tokenizer, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(tokenizer.content) | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="isn't supported"):
        TokenizerFile.load("other.json", str(tmp_path))


@pytest.mark.parametrize("capacity", [0, 3, 10_000])
def test_token_counts_are_exact_for_any_length_table_capacity(
    spark, tokenizer, capacity
):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "n_tokens", F.lit("old")
    )
    counts_df = count_tokens(
        docs_df, tokenizer, build_length_table(docs_df, tokenizer, capacity)
    )
    assert_same_rows(
        counts_df.drop("text"),
        enumerate(map(len, get_reference_token_ids(tokenizer, EDGE_CASE_TEXTS))),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)))
def test_elias_fano_round_trip(numbers):
    assert list(
        elias_fano.EliasFano(elias_fano.encode(np.array(sorted(numbers), np.uint64)))
    ) == sorted(numbers)


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 20_000))
    encoded = elias_fano.encode(boundaries)
    assert 8 * len(encoded) / len(boundaries) < np.log2(1000) + 2.3
    assert (elias_fano.EliasFano(encoded).select(np.arange(20_000)) == boundaries).all()


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_files_round_trip_edge_cases_in_doc_id_order(
    spark, tmp_path, all_partitions, end_id
):
    tokenizer = TokenizerFile.load(queries.WORD_TOKENIZER)
    out_dir = tmp_path / "my tokens"
    rows = [
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "a"),
        (50, "b"),
        (2**63 - 1, "last"),
    ]
    docs_df = create_literal_df(
        spark, [(None, "no id"), *rows[::-1]], "doc_id long, text string"
    )
    write_token_files(docs_df.limit(3), str(out_dir), tokenizer, end_id)
    manifest = write_token_files(
        docs_df.withColumn("start", F.lit(0)), str(out_dir), tokenizer, end_id
    ).collect()

    ids = [
        [*ids, end_id]
        for ids in get_reference_token_ids(tokenizer, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert len(manifest) > 1
    assert_same_rows(
        read_token_files(spark, str(out_dir)),
        zip([key for key, _ in rows], offsets, map(len, ids), ids),
    )

    (manifest_entry,) = (
        entry for entry in manifest if entry.first_doc_id <= 6 <= entry.last_doc_id
    )
    with pa.memory_map(str(out_dir / manifest_entry.file)) as source:
        assert TokenFile(source).document(6).tolist() == ids[7]
        with pytest.raises(KeyError):
            TokenFile(source).document(40)
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader((out_dir / manifest_entry.file).read_bytes()[:-1]))


def test_writer_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    docs_df = create_documents_df(spark, ["a " * 400_000] * 7)
    tokenizer = TokenizerFile.load(queries.WORD_TOKENIZER)
    manifest_df = write_token_files(
        docs_df, str(tmp_path), tokenizer, 1, file_tokens=10
    )
    assert manifest_df.count() > 1
    stored_df = read_token_files(spark, str(tmp_path), packed=True)
    assert_same_rows(
        stored_df.select("doc_id", "start"),
        [(doc_id, doc_id * 400_001) for doc_id in range(7)],
    )


def test_documents_are_written_exactly_once_after_executor_loss(
    spark, tmp_path, all_partitions
):
    docs_df = create_documents_df(spark, ["a b"] * 500)
    tokenizer = TokenizerFile.load(queries.WORD_TOKENIZER)
    with losing_shuffle_output(spark):
        write_token_files(docs_df, str(tmp_path), tokenizer, 1)
    stored_df = read_token_files(spark, str(tmp_path))
    assert_same_rows(
        stored_df.select("doc_id", "start"),
        [(doc_id, 3 * doc_id) for doc_id in range(500)],
    )


def test_token_queries_match_reference_on_sample_data(spark, sample_dir):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    doc_ids, texts = zip(*documents)
    word_bpe, byte_bpe = (
        TokenizerFile.load(name)
        for name in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
    )

    ids = get_reference_token_ids(word_bpe, texts)
    contents = map(packed, ids), map(
        str.encode, word_bpe.library().decode_batch(ids, skip_special_tokens=False)
    )
    digests = (
        [hashlib.sha256(content).hexdigest() for content in column]
        for column in contents
    )
    round_trip_df = queries.bpe_round_trip(spark, sample_dir)
    assert_same_rows(round_trip_df, zip(doc_ids, map(len, ids), *digests))

    lengths = [len(tokens) + 1 for tokens in ids]
    checksums = [zlib.crc32(packed([*tokens, 1])) for tokens in ids]
    stored_df = queries.token_file_export(spark, sample_dir)
    assert_same_rows(
        stored_df, zip(doc_ids, [0, *accumulate(lengths)], lengths, checksums)
    )

    counts_df = queries.document_token_counts(spark, sample_dir)
    sizes = zip(
        doc_ids,
        (len(text.encode()) for text in texts),
        map(len, get_reference_token_ids(byte_bpe, texts)),
    )
    assert_same_rows(counts_df, [(*row, row[2] > 512) for row in sizes])
    for df in (round_trip_df, counts_df):
        assert (
            "Exchange" not in get_physical_plan(df)
            and get_physical_plan(df).count("ArrowEvalPython") == 1
        )
