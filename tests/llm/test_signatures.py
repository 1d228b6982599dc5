"""Tests for shingling and for MinHash and SuperMinHash signatures. No Spark session is needed."""

import numpy as np
import pyarrow as pa
import pytest

from daymark.llm import minhash, superminhash
from daymark.llm.fuzzy_lines import LINE_BANDING
from daymark.llm.near_duplicates import DOCUMENT_BANDING
from daymark.llm.ragged import Ragged
from daymark.llm.shingles import GOLDEN_GAMMA, character_shingles, mix64, word_shingles


def random_hashes(seed, *shape):
    return np.random.default_rng(seed).integers(0, 2**64, shape, np.uint64)


def make_overlapping_set_pairs(n_pairs, n_shared, n_unique):
    hashes = random_hashes(n_shared, n_pairs, n_shared + 2 * n_unique)
    return [
        Ragged.of(list(side), np.uint64)
        for side in (hashes[:, n_unique:], hashes[:, :-n_unique])
    ]


def reference_superminhash(elements, n_slots):
    """Compute SuperMinHash without early stopping, evaluating every slot for every element."""
    signature = [2**63 - 1] * n_slots
    for element in elements:
        rng_state = np.array([element])
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            high_bits, fraction = divmod(int(rng_state[0]), 2**32)
            swap_index = rank + (high_bits * (n_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | fraction
            )
            rng_state = mix64(rng_state + GOLDEN_GAMMA)
    return signature


def test_early_stopping_preserves_signatures():
    sets = [random_hashes(size, size) for size in (3, 0, 1, 40, 400, 2)]
    sets.append(np.tile(sets[0], 5))
    actual = superminhash.signatures(Ragged.of(sets, np.uint64), 16)
    assert actual.tolist() == [
        reference_superminhash(elements, 16) for elements in sets
    ]


@pytest.mark.parametrize("method", [minhash, superminhash])
@pytest.mark.parametrize("own", [1, 15, 300])
def test_slot_match_rate_estimates_jaccard_similarity(method, own):
    left, right = (
        method.signatures(sets, 128)
        for sets in make_overlapping_set_pairs(1000, 2 * own, own)
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.01)


def test_superminhash_has_about_half_the_variance_on_small_sets():
    left, right = (
        superminhash.signatures(sets, 128)
        for sets in make_overlapping_set_pairs(3000, 30, 15)
    )
    assert (left == right).mean(axis=1).var() < 0.6 * (0.25 / 128)


@pytest.mark.parametrize("own", [1, 6, 50])
@pytest.mark.parametrize(
    ("method", "banding", "recall"),
    [(superminhash, DOCUMENT_BANDING, 1.0), (minhash, LINE_BANDING, 0.995)],
)
def test_pairs_at_threshold_share_lsh_band(method, banding, recall, own):
    left, right = (
        np.array(banding.keys(method.signatures(sets, banding.slots)).to_pylist())
        for sets in make_overlapping_set_pairs(2000, 8 * own, own)
    )
    assert (left == right).any(axis=1).mean() >= recall
    assert banding.miss_rate(0.8) < 1e-3


def test_short_texts_yield_one_shingle_and_empty_texts_yield_zero():
    texts = pa.array([None, "A b", "", " a\tB ", "a b c d e", " \n", "É", "é"])
    sets = [set(values) for values in word_shingles(texts, 4)]
    assert [len(values) for values in sets] == [0, 1, 0, 1, 2, 0, 1, 1]
    assert sets[1] == sets[3]
    assert sets[6] != sets[7]
    assert character_shingles(texts, 7).sizes.tolist() == [0, 1, 0, 1, 3, 0, 1, 1]


@pytest.mark.parametrize("shingles", [word_shingles, character_shingles])
def test_computes_signatures_for_batch_without_shingles(shingles):
    sets = shingles(pa.array([None, ""], pa.string()), 5).distinct()
    assert (
        superminhash.signatures(sets, 8).shape
        == minhash.signatures(sets, 8).shape
        == (2, 8)
    )
