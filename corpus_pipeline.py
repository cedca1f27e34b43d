"""Corpus pipeline: language filtering, near-duplicate removal, benchmark decontamination and BPE tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The filtering stages return
the retained rows unchanged, with all columns. Documents without letters, including null and empty texts, are dropped in
the first stage; an empty input produces an empty output. See the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.llm import bpe
from ordersieve.llm.decontamination import drop_contaminated
from ordersieve.llm.language_id import drop_unidentified
from ordersieve.llm.language_model import train_language_model
from ordersieve.llm.near_duplicates import drop_near_duplicates
from ordersieve.llm.pretokens import TokenizerFile
from ordersieve.llm.queries import WORD_TOKENIZER
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import materialize, scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that can't be confidently classified as one of the corpus's labelled languages."""
    return drop_unidentified(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (similarity threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, the token count ``n_tokens`` and the round-tripped text ``decoded``."""
    return bpe.round_trip(docs, TokenizerFile.load(WORD_TOKENIZER)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the shared directory; only the last is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
