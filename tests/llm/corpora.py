"""Small test corpora. All texts, addresses and chat turns are synthetic."""

import random
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ordersieve.llm import decontamination
from ordersieve.llm.cells import unpack
from ordersieve.llm.latent_space import NUM_TERMS, leading_directions, split_passages
from ordersieve.llm.words import bare_words
from ordersieve.sources.tables import create_literal_df
from tests.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "Twice the same.",
    "Twice the same.",
    "It's   they'LL 'tis a,b;c!!  \n\n  12345 x1y2 \x00\x1c end  ",
    "<|endoftext|> a<|endoftext|>.<|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ İstanbul Straße e\u0301 \u0301 ǅ \u212b \ufb01n a\u00a0 b\u2003  c\u3000\n d\u0085 e",
    "漢字かな交じり文。\U0001f30d\U0001f468\u200d\U0001f469 \ufeff\U000e0001",
    "ab" * 30_000,
    " " * 5000 + "-" * 5000,
    " ".join(f"w{i % 5003}" for i in range(60_000)),
]


def create_documents_df(
    spark: SparkSession, texts, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_literal_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(num_partitions)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 20_000
) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, approximating natural language."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.randrange(10**9)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def assert_search_fits_on_all_documents(
    spark: SparkSession, search: Callable[[DataFrame], DataFrame]
) -> None:
    """Search 120,000 clean passages in 40 documents and assert the latent space retains each document's unique word."""
    words = [f"topic{i}" for i in range(40)]
    latent_spaces = []

    def fit_and_record(*args) -> bytes:
        latent_spaces.append(leading_directions(*args))
        return latent_spaces[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "leading_directions", fit_and_record)
        documents_df = create_documents_df(spark, words).selectExpr(
            "doc_id", "repeat(text || ' ', 36012) AS text"
        )
        assert search(documents_df).count() == len(words)
    (latent_space,) = latent_spaces
    vectors = unpack(latent_space)[0].reshape(NUM_TERMS, -1)[
        split_passages(bare_words(pa.array(words))).terms[:, 0]
    ]
    assert (vectors.astype(float) ** 2).sum(axis=1) == pytest.approx(1, abs=0.01)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, table: str) -> None:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())
