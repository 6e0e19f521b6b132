"""NumPy kernels for a hashed maximum-entropy language model, applied to one batch of texts.

The softmax is factored by class (Goodman, 2001): a token's probability is the probability of its class
times that of the token within the class. Classes form a hierarchy, so no softmax has more than 16
outcomes. Each outcome's logit is its log relative frequency plus one weight per context feature, looked
up by hashing the feature and class into a single table
(Mikolov, Deoras, Povey, Burget and Černocký, 2011).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from salesflow.llm.arrays import TokenizedTexts, extend_hash, concat_ranges, mix64
from salesflow.llm.columns import WHITESPACE_WORD_PATTERN

OUTCOMES = 16
# Lookback offsets of each feature's context tokens: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Weights within this bound cannot make a softmax overflow or a probability underflow to 0.
MAX_WEIGHT = 6.0

# Sized so that the softmaxes of one batch fit in a core's cache.
_TOKENS_PER_CHUNK = 4096
# Number of softmax batches accumulated into a gradient plane while it is in the cache.
_GROUPS_PER_CHUNK = 64


class ClassTree(NamedTuple):
    """A hierarchical softmax tree. Nodes are the ``tokens``, an out-of-vocabulary leaf, then the classes.

    For each node, ``parent`` is the index of its class and ``outcome`` is its index within that class.
    ``log_shares`` has one row per class.
    """

    tokens: pd.Index
    parent: np.ndarray
    outcome: np.ndarray
    log_shares: np.ndarray


class SoftmaxBatch(NamedTuple):
    """One softmax per token position in ``places``, with the hash table ``slots`` of its features.

    ``taken`` is the index of each token's observed outcome in the flattened ``probabilities``.
    """

    places: np.ndarray
    slots: np.ndarray
    probabilities: np.ndarray
    taken: np.ndarray


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with a 0 terminating each text, and the offsets of the texts."""
    tokens, offsets = TokenizedTexts(texts, WHITESPACE_WORD_PATTERN).padded_hashes(1)
    return tokens.view(np.int64), offsets


def build_class_tree(tokens: np.ndarray, frequencies: np.ndarray) -> ClassTree:
    """Build a Huffman tree by merging the rarest nodes first, so frequent tokens have short paths."""
    heap = [(frequency, node) for node, frequency in enumerate(frequencies.tolist())]
    heapq.heapify(heap)
    n_classes = max(1, -(-(len(frequencies) - 1) // (OUTCOMES - 1)))
    parent = np.full(len(frequencies) + n_classes, -1, np.int32)
    outcome = np.zeros(len(parent), np.int8)
    log_shares = np.full((n_classes, OUTCOMES), -np.inf, np.float32)
    for class_id in range(n_classes):
        size = len(heap) - (n_classes - 1 - class_id) * (OUTCOMES - 1)
        weights, children = map(
            np.array, zip(*(heapq.heappop(heap) for _ in range(size)))
        )
        parent[children], outcome[children] = class_id, np.arange(size)
        log_shares[class_id, :size] = np.log(weights / weights.sum())
        heapq.heappush(heap, (float(weights.sum()), len(frequencies) + class_id))
    return ClassTree(pd.Index(tokens), parent, outcome, log_shares)


def lookup_leaves(classes: ClassTree, tokens: np.ndarray) -> np.ndarray:
    """Return the leaf index of each token."""
    return classes.tokens.get_indexer(tokens) % (len(classes.tokens) + 1)


def iter_softmax_batches(
    classes: ClassTree, weights: np.ndarray, leaves: np.ndarray, offsets: np.ndarray
) -> Iterator[SoftmaxBatch]:
    """Yield the softmaxes on each token's leaf-to-root path in batches, one level at a time."""
    contexts = _hash_contexts(leaves, offsets)
    shift = 65 - len(weights).bit_length()
    positions, nodes = np.arange(len(leaves)), leaves
    while len(positions):
        parents = classes.parent[nodes]
        outcomes = classes.outcome[nodes]
        slots = (
            (contexts.take(positions, axis=1) + mix64(parents.astype(np.uint64)))
            >> shift
        ).view(np.int64)
        for start in range(0, len(positions), _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            logits = classes.log_shares.take(parents[chunk], axis=0)
            for feature_slots in slots[:, chunk]:
                logits += weights.take(feature_slots, axis=0)
            probabilities = np.exp(logits, out=logits)
            probabilities /= np.einsum("ij->i", probabilities)[:, None]
            target_indices = np.arange(0, logits.size, OUTCOMES) + outcomes[chunk]
            yield SoftmaxBatch(
                positions[chunk],
                slots[:, chunk],
                probabilities.reshape(-1),
                target_indices,
            )
        below_root = parents < len(classes.log_shares) - 1
        positions = positions[below_root]
        nodes = parents[below_root] + (len(classes.tokens) + 1)


def log_probabilities(
    classes: ClassTree, weights: np.ndarray, leaves: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each token's leaf, given the preceding tokens in its text."""
    log_probs = np.zeros(len(leaves))
    for batch in iter_softmax_batches(classes, weights, leaves, offsets):
        log_probs[batch.places] += np.log10(batch.probabilities[batch.taken])
    return log_probs


def unpack_gradient(accumulator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an ``accumulate_gradient`` buffer into a gradient with one row per slot and slot usage counts."""
    planes, slot_counts = _split_planes(accumulator)
    return planes.T.copy().view(np.float32), slot_counts


def accumulate_gradient(
    accumulator: np.ndarray,
    classes: ClassTree,
    weights: np.ndarray,
    leaves: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Add the log-likelihood gradient and slot usage counts to ``accumulator`` (17 floats per slot)."""
    planes, slot_counts = _split_planes(accumulator)
    for batches in batched(
        map(
            _compute_residuals, iter_softmax_batches(classes, weights, leaves, offsets)
        ),
        _GROUPS_PER_CHUNK,
    ):
        for slots, _ in batches:
            np.add.at(slot_counts, slots.ravel(), np.ones(slots.size, np.float32))
        for plane_index, plane in enumerate(planes):
            for slots, residuals in batches:
                for feature_slots in slots:
                    np.add.at(plane, feature_slots, residuals[plane_index])


def _compute_residuals(decisions: SoftmaxBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and the residuals (observed minus expected), with one residual row per plane."""
    residuals = np.negative(decisions.probabilities, out=decisions.probabilities)
    residuals[decisions.taken] += 1
    return (
        decisions.slots,
        residuals.view(np.complex64).reshape(len(decisions.places), -1).T.copy(),
    )


def _split_planes(accumulator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the accumulator into views of the gradient planes and the slot usage counts.

    Scatter-adds cost per element and per cache miss, so each complex plane packs two outcomes.
    """
    n_slots = len(accumulator) // (OUTCOMES + 1)
    return (
        accumulator[:-n_slots].view(np.complex64).reshape(-1, n_slots),
        accumulator[-n_slots:],
    )


def _hash_contexts(leaves: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a context hash per feature and token, using a padding token before the start of each text."""
    leaf_hashes = mix64(leaves.astype(np.uint64) + 1)
    positions = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    contexts = np.empty((len(FEATURES), len(leaves)), np.uint64)
    for feature_index, distances in enumerate(FEATURES):
        context = np.full(len(leaves), feature_index + 1, np.uint64)
        for distance in distances:
            context = extend_hash(
                context, np.roll(leaf_hashes, distance) * (positions >= distance)
            )
        contexts[feature_index] = context
    return contexts
