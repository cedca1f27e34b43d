"""Naive Bayes language classifier over hashed byte trigrams of a text's letters."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.batches import split_text_batches, sanitize_text
from ordersieve.llm.cells import Arrays, tree_aggregate
from ordersieve.llm.words import Sequences, letter_bytes

UNDETERMINED = "und"
"""Label for texts that match no trained language. Its trigram distribution is uniform."""

MAX_LANGUAGES = 200
"""Limits the model size, which is half a megabyte per language."""

SLICE_BYTES = 1 << 18

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_FOREIGN_SHARE = 0.05
"""Uniform smoothing weight, which allows for out-of-language content such as names, code and quotations."""


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    """``UNDETERMINED`` followed by the trained languages in ascending order."""
    weights: np.ndarray
    """Log-likelihood contributions, indexed by language and trigram."""

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of log-likelihoods. Texts without letters get a row of zeros."""
        features, offsets = _hash_trigrams(texts)
        return np.column_stack(
            [
                np.add.reduceat(weights[features], offsets[:-1])
                for weights in self.weights
            ]
        )


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the trigram counts of ``text`` per ``lang``. Unlabelled rows are ignored."""
    train_df = labelled_df.select("lang", sanitize_text().alias("text")).where(
        ~F.col("lang").isin("", UNDETERMINED)
    )
    languages = sorted(
        row.lang for row in train_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        counts = np.zeros((len(languages), _NUM_FEATURES), np.int64)
        for batch in split_text_batches(batches, 4 * SLICE_BYTES):
            for language in batch["lang"].unique():
                features = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ).values
                counts[languages.index(language.as_py())] += np.bincount(
                    features, minlength=_NUM_FEATURES
                )
        yield [counts.ravel()]

    (counts,) = (
        tree_aggregate(
            train_df, count_trigrams, lambda left, right: [left[0] + right[0]]
        )
        if languages
        else [np.zeros(0)]
    )
    counts = counts.reshape(-1, _NUM_FEATURES)[:, 1:]
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    uniform = np.full(_NUM_FEATURES - 1, 1 / _NUM_FEATURES)
    weights = np.zeros((len(languages) + 1, _NUM_FEATURES))
    # Each byte appears in three trigrams, so divide by 3 to avoid triple counting.
    weights[:, 1:] = (
        np.log(
            np.vstack(
                (uniform, (1 - _FOREIGN_SHARE) * probs + _FOREIGN_SHARE * uniform)
            )
        )
        / 3
    )
    return LanguageModel((UNDETERMINED, *languages), weights)


def _hash_trigrams(texts: pa.Array) -> Sequences:
    """Hash the trigram around each letter byte. All other bytes map to feature 0, which has zero weight."""
    data, offsets, is_letter = letter_bytes(texts)
    padded = np.pad(data * is_letter, 1).astype(np.uint32)
    hashes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _FEATURE_BITS)
    return Sequences((hashes * is_letter).astype(np.intp), offsets)
