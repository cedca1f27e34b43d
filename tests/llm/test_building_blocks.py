"""Tests for batching, word hashing, array serialization and worker memory management."""

import gc
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ordersieve.llm import worker_memory
from ordersieve.llm.batches import slices_by_weight, rebatch_by_text_size
from ordersieve.llm.cells import pack, unpack
from ordersieve.llm.words import KeyIndex, bare_words, factorize_hashes, spaced_words
from tests.llm.corpora import words_of

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    ("hashed", "split"),
    [
        (spaced_words, words_of),
        (bare_words, lambda text: re.findall(r"\w+", text.lower())),
    ],
)
@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAéÉ1 \n\x0b\x00\x1c ’.", "a" * 8])).map("".join),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(hashed, split, texts):
    hashes = hashed(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split(text)]
    assert hashes.lengths.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@deterministic_settings
@given(
    st.lists(
        arrays(st.sampled_from(["i1", "i4", "i8", "u8", "f4", "?"]), st.integers(0, 20))
    )
)
def test_pack_unpack_round_trip(columns):
    unpacked = unpack(pack(*columns))
    assert [(array.dtype, array.tobytes()) for array in unpacked] == [
        (col.dtype, col.tobytes()) for col in columns
    ]


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 2, 3, 2**40, 2**40 + 1, 2**64 - 1])))
def test_factorize_distinguishes_hashes_differing_only_in_low_bits(hashes):
    codes, first_indices = factorize_hashes(np.array(hashes, np.uint64))
    assert first_indices[codes].tolist() == list(map(hashes.index, hashes)) and len(
        first_indices
    ) == len(set(hashes))


@deterministic_settings
@given(*[st.lists(st.integers(0, 2**64 - 1), unique=True)] * 2)
def test_key_index_returns_one_based_ids_and_zero_for_unknown_keys(keys, other_keys):
    index = KeyIndex(np.array(keys, np.uint64), slots_per_key=1)
    lookup_keys = [0, *other_keys, *keys]
    expected = [keys.index(key) + 1 if key in keys else 0 for key in lookup_keys]
    assert index.numbers(np.array(lookup_keys, np.uint64)).tolist() == expected


def test_pack_uses_two_bytes_for_small_values_mixed_with_hashes():
    words = np.random.default_rng(0).integers(65_535, size=10_000, dtype=np.uint64)
    words[:4] = 65_534, 65_535, 65_536, 2**64 - 1
    assert (
        len(pack(words)) < 2.05 * len(words)
        and unpack(pack(words))[0].tolist() == words.tolist()
    )


@deterministic_settings
@given(st.lists(st.integers(0, 100)), st.integers(1, 300))
def test_slices_cover_input_and_stay_near_weight_limit(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slices_by_weight(np.array(weights, np.int64), limit)
    ]
    assert sum(chunks, []) == weights and all(
        sum(chunk[:-1]) <= 1.5 * limit + 1 for chunk in chunks
    )


@pytest.mark.parametrize("rows_per_batch", [7, 100])
def test_rebatch_meets_target_size_regardless_of_input_batch_size(rows_per_batch):
    table = pa.table({"doc_id": range(100), "text": ["a" * 100_000] * 100})
    batches = list(rebatch_by_text_size(table.to_batches(rows_per_batch), 3_000_000))
    assert pa.Table.from_batches(batches) == table
    assert min(map(len, batches[:-1])) >= 30 and max(map(len, batches)) <= 40


def test_worker_caches_object_until_a_task_does_not_use_it(monkeypatch):
    build_calls = []
    load_a, load_b = (
        worker_memory.kept_by_worker(build_calls.append) for _ in range(2)
    )
    for task_id, calls in enumerate(
        [{load_a: "a", load_b: "b"}] * 2 + [{load_a: "a"}, {load_a: "a", load_b: "b"}]
    ):
        monkeypatch.setattr(
            worker_memory, "_current_task", lambda task_id=task_id: task_id
        )
        for _ in worker_memory.releasing_memory(range(3)):
            for cached_loader, argument in calls.items():
                cached_loader(argument)
    assert build_calls == ["a", "b", "b"]


def test_releasing_memory_returns_frozen_objects_to_gc():
    long_lived_obj = [[]]
    assert list(worker_memory.reusing_memory(range(3))) == [0, 1, 2]
    assert not any(obj is long_lived_obj for obj in gc.get_objects())
    list(worker_memory.releasing_memory(range(3)))
    assert any(obj is long_lived_obj for obj in gc.get_objects())
