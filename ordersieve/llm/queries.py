"""Queries that run the operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm import bpe
from ordersieve.llm.decontamination import find_leaks
from ordersieve.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from ordersieve.llm.language_model import train_language_model
from ordersieve.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from ordersieve.llm.pretokens import TokenizerFile
from ordersieve.llm.suffix_tree import train_suffix_tree, score_texts
from ordersieve.llm.token_counts import count_tokens
from ordersieve.llm.token_files import read_token_files, write_token_files
from ordersieve.llm.top_k import quantize_embeddings, top_k
from ordersieve.llm.url_filter import Rule, classify_urls
from ordersieve.operators.joins import join_lookup
from ordersieve.sources.tables import ROW_TAG, read_table, union_by_name, with_row_tag
from ordersieve.sources.workspace import resolve_output_path, staged

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
TOKEN_LIMIT = 512

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def is_held_out(key: str) -> Column:
    """Return a predicate that selects the 20% of ids held out from training."""
    return F.crc32(F.col(key).cast("string")) % 5 == 1


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on labelled documents outside the held-out set, so that set can measure its accuracy.
    """
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~is_held_out("doc_id")))
    evidence = union_by_name(
        [
            extract_document_evidence(documents),
            extract_page_evidence(read_table(spark, data_dir, "pages")),
        ]
    )
    return identify_languages(evidence, model, ["doc_id", "page_id"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is ``contaminated``, and its leaked benchmark item with the highest overlap."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    top_leak = F.get(
        F.array_sort(
            "leaks", lambda a, b: F.signum(b["overlap"] - a["overlap"]).cast("int")
        ),
        0,
    )
    details = (top_leak[name].alias(name) for name in ("item_id", "cosine", "overlap"))
    leak_count = F.size("leaks")
    return leaks.select(
        "doc_id",
        (leak_count > 0).alias("contaminated"),
        leak_count.alias("n_items"),
        *details
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, with vectors quantized to steps of 1/64."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def token_file_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = resolve_output_path(spark, output_root, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        TokenizerFile.load(WORD_TOKENIZER),
        END_ID,
    )
    exported = read_token_files(spark, output_dir, packed=True)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page. Labels are joined by id, and a page is bad if any label is toxic or low quality."""
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    is_bad = F.bool_or(F.greatest(F.col("toxic") == 1, F.col("quality") == 0)).alias(
        "is_bad"
    )
    page_labels = labels.groupBy(F.col("doc_id").alias("page_id")).agg(is_bad)
    urls = with_row_tag(pages).select("page_id", "url", ROW_TAG)
    with staged(page_labels) as staged_labels:
        labelled_urls = join_lookup(
            urls, staged_labels, ["page_id"], "inner", spread_by=[ROW_TAG]
        )
        return classify_urls(pages, labelled_urls, URL_RULES)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained without the held-out set."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out("doc_id")
    tree = train_suffix_tree(documents.where(~held_out))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    scores = score_texts(documents, tree)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.load(WORD_TOKENIZER),
        packed=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_tripped.select("doc_id", "n_tokens", *digests)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed ``TOKEN_LIMIT``."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), TokenizerFile.load(BYTE_TOKENIZER)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
