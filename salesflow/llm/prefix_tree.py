"""The per-task part of the Jaccard join: probing a size-bounded prefix tree of ordered sets.

A set is an ascending sequence of weighted symbols. Its size may exceed the sum of the weights, because
it also counts elements unique to that set. Rows flagged ``resident`` are indexed in the tree, and the
other rows probe it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesflow.llm.arrays import offsets_from_counts, run_start_mask

_CELLS_PER_PASS = 2_000_000


class OrderedSet(NamedTuple):
    """A set's ``symbols`` and the suffix weight from each position to the end (``left``)."""

    number: int
    size: int
    symbols: np.ndarray
    left: np.ndarray


class Node(NamedTuple):
    """A tree node: the symbols on its incoming ``edge``, the sets ending here, and subtree bounds for pruning."""

    edge: np.ndarray
    ending: list[OrderedSet]
    least_size: int
    most_left: int
    children: list[Node]


def link_similar_sets(min_percent: int, rows: pa.Table) -> pa.Table:
    """Return edges ``(a, b)`` with the same connected components as the similar (indexed, probe) pairs.

    There are fewer edges than sets, however many pairs are similar.
    """
    ids, local_ids = np.unique(rows["set_id"].to_numpy(), return_inverse=True)
    labels = np.arange(len(ids))
    for indexed_id, match_ids in _iter_matches(min_percent, rows, local_ids):
        _merge_components(labels, indexed_id, match_ids)
    is_non_root = labels != np.arange(len(ids))
    return pa.table({"a": ids[labels[is_non_root]], "b": ids[is_non_root]})


def count_similar_sets(min_percent: int, rows: pa.Table) -> pa.Table:
    """Return each set ``b`` in a similar pair, with its component's representative ``a`` and its ``n_links``.

    A set has one link for each of the ``copies`` of a similar set. A pair counts only when the indexed
    set sorts first by size and id, so it counts once even if both sets probe each other.
    """
    ids, first_rows, local_ids = np.unique(
        rows["set_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes, copies = (rows[name].to_numpy()[first_rows] for name in ("size", "copies"))
    ranks = np.argsort(np.lexsort((ids, sizes)))
    labels = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for indexed_id, match_ids in _iter_matches(min_percent, rows, local_ids):
        later_ids = match_ids[ranks[match_ids] > ranks[indexed_id]]
        link_counts[indexed_id] += copies[later_ids].sum()
        link_counts[later_ids] += copies[indexed_id]
        _merge_components(labels, indexed_id, later_ids)
    has_links = link_counts > 0
    return pa.table(
        {
            "a": ids[labels[has_links]],
            "b": ids[has_links],
            "n_links": link_counts[has_links],
        }
    )


def build_tree(sets: list[OrderedSet]) -> list[Node]:
    """Build a compressed prefix tree of the sets and return its top-level nodes."""
    roots = []
    stack = [(roots, sorted(sets, key=lambda member: member.symbols.tolist()), 0)]
    while stack:
        siblings, members, depth = stack.pop()
        for _, branch in groupby(members, lambda member: member.symbols[depth]):
            branch = list(branch)
            end = _common_prefix_length(branch[0].symbols, branch[-1].symbols)
            node = Node(
                edge=branch[0].symbols[depth:end],
                ending=[member for member in branch if len(member.symbols) == end],
                least_size=min(member.size for member in branch),
                most_left=max(member.left[end] for member in branch),
                children=[],
            )
            siblings.append(node)
            stack.append((node.children, branch[len(node.ending) :], end))
    return roots


def probe(
    roots: list[Node],
    probe_sets: tuple[OrderedSet, ...],
    weights: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the local ids of indexed sets, each with the local ids of the probe sets similar to it.

    The probe sets traverse the tree together, and an edge's overlap is computed once for its whole subtree.
    A probe set is pruned when even a full overlap of the remaining symbols would miss the threshold.
    """
    probe_weights = np.zeros((len(weights), len(probe_sets)), np.int32)
    for column, probe_set in enumerate(probe_sets):
        probe_weights[probe_set.symbols, column] = weights[probe_set.symbols]
    prefix_sums = probe_weights.cumsum(axis=0, dtype=np.int32)
    local_ids, sizes = np.array(
        [(probe_set.number, probe_set.size) for probe_set in probe_sets]
    ).T

    stack = [(roots, np.arange(len(probe_sets)), np.zeros(len(probe_sets), np.int64))]
    while stack:
        nodes, active, parent_overlaps = stack.pop()
        for node in nodes:
            overlaps = parent_overlaps + probe_weights[node.edge[:, None], active].sum(
                axis=0
            )
            remaining = np.minimum(
                prefix_sums[-1, active] - prefix_sums[node.edge[-1], active],
                node.most_left,
            )
            is_candidate = (100 + min_percent) * (
                overlaps + remaining
            ) >= min_percent * (node.least_size + sizes[active])
            if is_candidate.any():
                candidates = active[is_candidate]
                overlaps = overlaps[is_candidate]
                for indexed_set in node.ending:
                    is_similar = (100 + min_percent) * overlaps >= min_percent * (
                        indexed_set.size + sizes[candidates]
                    )
                    yield indexed_set.number, local_ids[candidates[is_similar]]
                stack.append((node.children, candidates, overlaps))


def _iter_matches(
    min_percent: int, rows: pa.Table, local_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Build a tree from the ``resident`` rows and probe it with the other rows, in batches of bounded size."""
    sets, weights = _build_ordered_sets(rows, local_ids)
    indexed_flags = rows["resident"].to_pylist()
    roots = build_tree(
        [
            ordered_set
            for ordered_set, is_indexed in zip(sets, indexed_flags)
            if is_indexed
        ]
    )
    probe_sets = [
        ordered_set
        for ordered_set, is_indexed in zip(sets, indexed_flags)
        if not is_indexed
    ]
    for batch in batched(probe_sets, max(1, _CELLS_PER_PASS // len(weights))):
        yield from probe(roots, batch, weights, min_percent)


def _merge_components(
    labels: np.ndarray, indexed_id: int, match_ids: np.ndarray
) -> None:
    labels_to_merge = np.append(labels[match_ids], labels[indexed_id])
    if labels_to_merge.min() < labels_to_merge.max():
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def _build_ordered_sets(
    rows: pa.Table, local_ids: np.ndarray
) -> tuple[list[OrderedSet], np.ndarray]:
    """Return the rows' sets, with symbols numbered in global sort order, and each symbol's weight."""
    symbol_lists = rows["symbols"].combine_chunks()
    entries = symbol_lists.flatten()
    frequency, shingle, weight, suffix_weight = (
        entries.field(name).to_numpy()
        for name in ("frequency", "shingle", "weight", "left")
    )
    order = np.lexsort((shingle, frequency))
    is_new = run_start_mask(shingle[order])
    symbols = np.empty(len(order), np.int64)
    symbols[order] = np.cumsum(is_new) - 1
    offsets = offsets_from_counts(symbol_lists.value_lengths().to_numpy())
    sets = [
        OrderedSet(
            local_id, size, symbols[start:end], np.append(suffix_weight[start:end], 0)
        )
        for local_id, size, start, end in zip(
            local_ids, rows["size"].to_pylist(), offsets, offsets[1:]
        )
    ]
    return sets, weight[order[is_new]]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())
