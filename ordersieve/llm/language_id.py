"""Language identification that combines text, declared language and host evidence using Bayes' rule.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host, domain, suffix)

Only the first factor needs labels (see ``language_model``). The others are estimated from the corpus by summing the
texts' normalized likelihoods (*votes*) per group, so a declared language is weighted by its observed reliability.
Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the corpus. Each
level excludes the votes of the level below it, which avoids double counting and keeps a text out of its own prior.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.columns import total
from ordersieve.llm.addresses import domain_of, extract_host, suffix_of
from ordersieve.llm.batches import to_list_array, map_text_slices
from ordersieve.llm.language_model import SLICE_BYTES, UNDETERMINED, LanguageModel
from ordersieve.llm.lookups import join_findings
from ordersieve.operators.joins import join_lookup
from ordersieve.sources.workspace import Scratch, materialize, scratch_space

PRIOR_STRENGTH = 10.0
"""Pseudo-count of the inherited prior: the number of votes at which a group's own votes carry equal weight."""

MIN_CONFIDENCE = 0.5

_DECLARED_LANGUAGE_WEIGHT = 0.8
"""Assumed accuracy of a declared language before it is updated from the corpus."""

_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*+>|&#?\w{1,10};"
_DECLARED_LANGUAGE = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])"""
)


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, the visible ``text`` of ``html``, the ``host`` of ``url`` and the ``declared`` language."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _MARKUP, " ").alias("text"),
        extract_host(F.col("url")).alias("host"),
        F.lower(F.regexp_extract("html", _DECLARED_LANGUAGE, 1)).alias("declared"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``source`` as ``host`` and an empty ``declared`` language for plain documents."""
    return documents.select(
        "doc_id", "text", F.col("source").alias("host"), F.lit("").alias("declared")
    )


def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    keys: Sequence[str],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language``, posterior ``confidence``, ``text_language`` and ``kept``.

    ``evidence`` must have ``text``, ``host`` and ``declared``; null or empty hosts and declarations are ignored. Text
    that is null, has no letters or matches no trained language is labelled 'und'. ``kept`` is true unless the row is
    'und' or below ``min_confidence``. Ties are broken by language name. Duplicate rows are preserved, and each one
    contributes to the priors.

    If the model has no trained languages, every text is labelled 'und' and is kept as long as it has letters.
    """
    language_names = F.lit(list(model.languages))
    is_untrained = model.languages == (UNDETERMINED,)

    def argmax_language(scores: str) -> Column:
        return F.element_at(
            language_names, F.array_position(scores, F.array_max(scores)).cast("int")
        )

    with scratch_space(evidence.sparkSession) as scratch:
        votes_df = scratch.store(_with_likelihoods(evidence, model, keys))
        joint_df = _with_priors(votes_df, model.languages, scratch).withColumn(
            "joint", _elementwise_product("votes", "prior")
        )
        predictions = joint_df.select(
            "key.*",
            argmax_language("joint").alias("language"),
            F.coalesce(
                F.try_divide(F.array_max("joint"), _array_sum("joint")), F.lit(0.0)
            ).alias("confidence"),
            argmax_language("votes").alias("text_language"),
        )
        is_accepted = ((F.col("language") != UNDETERMINED) | is_untrained) & (
            F.col("confidence") >= min_confidence
        )
        return materialize(predictions.withColumn("kept", is_accepted))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop all rows sharing a ``doc_id`` (null-safe) with a row ``identify_languages`` rejects, keeping all columns."""
    predictions = identify_languages(
        extract_document_evidence(documents), model, ["doc_id"], min_confidence
    )
    rejected_ids = materialize(
        predictions.where("NOT kept").select("doc_id").distinct()
    )
    return join_findings(documents, F.col("doc_id"), rejected_ids, "anti")


def _with_likelihoods(
    evidence: DataFrame, model: LanguageModel, keys: Sequence[str]
) -> DataFrame:
    """Replace each text with its per-language likelihoods, normalized to sum to one, or zeros if it has no letters."""
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)

    def compute_votes(texts: pa.Array) -> pa.Array:
        log_likelihoods = broadcast_model.value.log_likelihoods(texts)
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        votes = (
            likelihoods
            / likelihoods.sum(axis=1, keepdims=True)
            * log_likelihoods.any(axis=1, keepdims=True)
        )
        return to_list_array(votes.ravel(), np.arange(len(texts) + 1) * votes.shape[1])

    return evidence.select(
        F.struct(*keys).alias("key"),
        *(F.nullif(name, F.lit("")).alias(name) for name in ("host", "declared")),
        map_text_slices(
            evidence.sparkSession, compute_votes, "array<double>", SLICE_BYTES
        ).alias("votes"),
    )


def _with_priors(
    df: DataFrame, languages: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add ``prior``, which is proportional to each language's probability given the host and the declared language."""

    def sum_votes(votes_col: str) -> Column:
        return F.array(
            *(total(F.col(votes_col)[index]) for index in range(len(languages)))
        )

    by_host = df.groupBy("host").agg(sum_votes("votes").alias("host_votes"))
    hosts = scratch.store(by_host.withColumn("domain", domain_of(F.col("host"))))
    by_domain = hosts.groupBy("domain").agg(
        sum_votes("host_votes").alias("domain_votes")
    )
    domains = scratch.store(by_domain.withColumn("suffix", suffix_of(F.col("domain"))))
    suffixes = scratch.store(
        domains.groupBy("suffix").agg(sum_votes("domain_votes").alias("suffix_votes"))
    )
    declarations = scratch.store(
        df.groupBy("declared").agg(sum_votes("votes").alias("declared_votes"))
    )
    corpus_votes = np.array(suffixes.agg(sum_votes("suffix_votes")).first()[0]) + 1
    corpus_prior = F.lit((corpus_votes / corpus_votes.sum()).tolist())

    domains = join_lookup(domains, suffixes, ["suffix"], spread_by=["domain"])
    domain_prior = _smooth_language_shares(
        "domain_votes",
        "host_votes",
        _smooth_language_shares("suffix_votes", "domain_votes", corpus_prior),
    )
    hosts = join_lookup(hosts, domains, ["domain"], spread_by=["host"])
    hosts = scratch.store(
        hosts.select("host", "host_votes", domain_prior.alias("inherited"))
    )
    df = join_lookup(df, declarations, ["declared"], spread_by=["key"])
    df = join_lookup(df, hosts, ["host"], spread_by=["key"])

    def boost_declared(language: Column, share: Column) -> Column:
        return (language == F.col("declared")).cast(
            "double"
        ) * _DECLARED_LANGUAGE_WEIGHT + share * corpus_weight

    corpus_weight = F.when(
        F.col("declared").isin(*languages), 1 - _DECLARED_LANGUAGE_WEIGHT
    ).otherwise(1)
    declared_prior = _smooth_language_shares(
        "declared_votes",
        "votes",
        F.zip_with(F.lit(list(languages)), corpus_prior, boost_declared),
    )
    lift = F.zip_with(
        F.coalesce(declared_prior, corpus_prior),
        corpus_prior,
        lambda prob, baseline: prob / baseline,
    )
    host_prior = F.coalesce(
        _smooth_language_shares("host_votes", "votes", F.col("inherited")), corpus_prior
    )
    return df.withColumn("prior", _elementwise_product(host_prior, lift))


def _smooth_language_shares(group_votes: str, own_votes: str, prior: Column) -> Column:
    """Return a group's leave-one-out language distribution with Dirichlet smoothing, or null if there is no group."""
    other_votes = F.zip_with(
        group_votes, own_votes, lambda group, own: F.greatest(group - own, F.lit(0.0))
    )
    weights = F.zip_with(
        other_votes, prior, lambda votes, share: votes + PRIOR_STRENGTH * share
    )
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda a, b: a + b,
        lambda norm: F.transform(weights, lambda w: w / norm),
    )


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _array_sum(values: str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
