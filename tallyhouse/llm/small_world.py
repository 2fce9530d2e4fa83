"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so each layer is a prefix of the nodes and node 0 is the
entry point. Adjacency lists are stored layer by layer in one flat array, with a fixed number of
slots per node. Unused slots hold self-loops. The similarity metric is the inner product.

Searches are batched, so each step takes a few vectorised operations. A candidate is packed into a
64-bit integer that sorts nearest first and holds its score, its node id and an expanded flag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.tasks import sizes_to_offsets, expand_run_indices

SEARCHES_PER_BATCH = 256

_BACKLINKS_PER_BATCH = 4
# Each search step expands one candidate per this many beam slots.
_BEAM_PER_EXPANSION = 16
# Sized so that gathered vectors stay in the CPU cache until they are scored.
_BYTES_PER_BATCH = 1 << 18
_EXPANDED_FLAG = 1
# Sentinel that sorts after all valid candidates and is already marked as expanded.
_NO_CANDIDATE = (np.iinfo(np.int32).max << 32) | _EXPANDED_FLAG


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integers with the same order. The mapping is its own inverse."""
    return bits ^ ((bits >> 31) & np.iinfo(np.int32).max)


def _pack_candidates(
    scores: np.ndarray, nodes: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    packed = (
        _to_sortable_bits((-scores).view(np.int32)).astype(np.int64) << 32 | nodes << 1
    )
    return np.where(is_valid, packed, _NO_CANDIDATE)


def _unpack_nodes(candidates: np.ndarray) -> np.ndarray:
    return (candidates & np.iinfo(np.uint32).max) >> 1


def _unpack_scores(candidates: np.ndarray) -> np.ndarray:
    return -_to_sortable_bits((candidates >> 32).astype(np.int32)).view(np.float32)


def _compact_rows(values: np.ndarray) -> np.ndarray:
    """Sort each row and drop the leading columns that contain only zero padding."""
    sorted_values = np.sort(values)
    return sorted_values[:, np.count_nonzero(sorted_values.max(axis=0) == 0) :]


def _slots(num_layers: int, links: int) -> np.ndarray:
    """Return each layer's slots per node. The bottom layer has ``2 * links`` plus a ring link."""
    return np.array([2 * links + 1] + [links] * (num_layers - 1))


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: float32 ``vectors``, bottom-up layer sizes and a flat adjacency array."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray
    links: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, links: int, beam: int
    ) -> Graph:
        """Build a graph from vectors sorted by descending ``levels``.

        Each node is linked to a subset of its ``beam`` nearest neighbours. A ring is then added to
        the bottom layer so that every node is reachable from every other.
        """
        layer_sizes = np.bincount(levels)[::-1].cumsum()[::-1]
        self_loops = map(
            np.repeat, map(np.arange, layer_sizes), _slots(len(layer_sizes), links)
        )
        graph = cls(
            vectors,
            layer_sizes,
            np.concatenate(list(self_loops), dtype=np.int32),
            links,
        )
        bottom, *upper = graph.layers()
        nodes = np.arange(len(vectors))
        for start in range(1, len(nodes), SEARCHES_PER_BATCH):
            graph._insert(
                nodes[start : start + SEARCHES_PER_BATCH],
                [bottom[:, :-1], *upper],
                beam,
            )
        successors = np.roll(nodes, -1)
        bottom[:, -1] = np.where(
            (bottom == successors[:, None]).any(axis=1), nodes, successors
        )
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's adjacency lists, with one row per node."""
        offsets = sizes_to_offsets(
            self.layer_sizes * _slots(len(self.layer_sizes), self.links)
        )[1:-1]
        parts = zip(np.split(self.neighbours, offsets), self.layer_sizes, strict=True)
        return [part.reshape(size, -1) for part, size in parts]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, or all nodes if fewer exist."""
        bottom, *upper = self.layers()
        candidates = self._entry(queries)
        for layer in reversed(upper):
            candidates = self._walk(layer, queries, candidates, 1)
        return _unpack_nodes(
            self._walk(bottom, queries, candidates, min(beam, len(bottom)))
        )

    def _entry(self, queries: np.ndarray) -> np.ndarray:
        return _pack_candidates(queries @ self.vectors[:1].T, np.int64(0), np.True_)

    def _score(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.empty((*nodes.shape, 1), np.float32)
        batch_size = 1 + _BYTES_PER_BATCH // max(
            nodes.shape[1] * self.vectors[0].nbytes, 1
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        ):
            np.matmul(
                self.vectors.take(nodes[batch], axis=0),
                queries[batch, :, None],
                scores[batch],
            )
        return scores[:, :, 0]

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a beam search on one layer until the ``beam`` nearest candidates are all expanded."""
        results = np.full((len(queries), beam), _NO_CANDIDATE)
        unvisited = np.ones(len(queries) * len(layer), bool)
        query_idx, slot_idx = np.nonzero(entry_points != _NO_CANDIDATE)
        results[query_idx, slot_idx] = (
            entry_points[query_idx, slot_idx] & ~_EXPANDED_FLAG
        )
        unvisited[
            query_idx * len(layer) + _unpack_nodes(results[query_idx, slot_idx])
        ] = False
        active = np.arange(len(queries))
        candidates = results.copy()
        while len(active):
            is_expanded = candidates.astype(np.int8) & _EXPANDED_FLAG
            if (is_done := is_expanded.all(axis=1)).any():
                results[active[is_done]] = candidates[is_done]
                active = active[~is_done]
                candidates = candidates[~is_done]
                queries = queries[~is_done]
                continue
            discovered = []
            for _ in range(max(beam // _BEAM_PER_EXPANSION, 1)):
                nearest_idx = np.arange(len(active)), is_expanded.argmin(axis=1)
                is_expanded[nearest_idx] = _EXPANDED_FLAG
                candidates[nearest_idx] |= _EXPANDED_FLAG
                neighbours = layer[_unpack_nodes(candidates[nearest_idx])]
                flat_idx = active[:, None] * len(layer) + neighbours
                discovered.append((neighbours + 1) * unvisited.take(flat_idx))
                unvisited[flat_idx] = False
            new_nodes = _compact_rows(np.hstack(discovered)) - 1
            new_candidates = _pack_candidates(
                self._score(queries, new_nodes), new_nodes, new_nodes >= 0
            )
            candidates = np.sort(np.hstack([candidates, new_candidates]))[:, :beam]
        return results

    def _insert(self, nodes: np.ndarray, layers: list[np.ndarray], beam: int) -> None:
        """Descend greedily to each node's level, then link it on that layer and all below."""
        vectors = self.vectors[nodes]
        candidates = self._entry(vectors)
        for layer in reversed(layers):
            new_nodes = nodes[nodes < len(layer)]
            candidates = self._walk(
                layer, vectors, candidates, beam if len(new_nodes) else 1
            )
            if len(new_nodes):
                # Earlier nodes in this batch are not reachable yet, so score them directly.
                new_vectors = vectors[: len(new_nodes)]
                batch_candidates = _pack_candidates(
                    new_vectors @ new_vectors.T,
                    new_nodes,
                    new_nodes < new_nodes[:, None],
                )
                nearest = np.sort(
                    np.hstack([candidates[: len(new_nodes)], batch_candidates])
                )[:, :beam]
                layer[new_nodes, : self.links] = self._choose(
                    new_nodes, nearest, self.links
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add backlinks to the new nodes, pruning any adjacency lists that overflow."""
        targets = layer[new_nodes, : self.links].ravel()
        sources = np.repeat(new_nodes, self.links)
        valid_idx = np.flatnonzero(targets != sources)
        order = valid_idx[np.argsort(targets[valid_idx], kind="stable")]
        unique_targets, counts = np.unique(targets[order], return_counts=True)
        backlinks = np.repeat(unique_targets[:, None], counts.max(initial=0), axis=1)
        backlinks[expand_run_indices(counts)] = sources[order]
        for start in range(0, backlinks.shape[1], _BACKLINKS_PER_BATCH):
            nodes = unique_targets[counts > start]
            pending = backlinks[counts > start, start:]
            candidate_nodes = np.hstack(
                [layer[nodes], pending[:, :_BACKLINKS_PER_BATCH]]
            )
            scores = self._score(self.vectors[nodes], candidate_nodes)
            candidates = np.sort(
                _pack_candidates(
                    scores, candidate_nodes, candidate_nodes != nodes[:, None]
                )
            )
            layer[nodes] = self._choose(nodes, candidates, layer.shape[1])

    def _choose(
        self, base_nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select each base node's neighbours from its candidates, which are sorted nearest first.

        A candidate closer to a selected neighbour than to the base node is reachable through that
        neighbour, so it is only used to fill spare slots. This preserves links between clusters.
        """
        is_valid = candidates != _NO_CANDIDATE
        nodes = np.where(is_valid, _unpack_nodes(candidates), base_nodes[:, None])
        overflow_idx = np.flatnonzero(is_valid.sum(axis=1) > max_degree)
        vectors = self.vectors.take(nodes[overflow_idx], axis=0)
        is_selected = is_valid[overflow_idx]
        pairwise_scores = vectors @ vectors.transpose(0, 2, 1).copy()
        is_diverse = (
            pairwise_scores <= _unpack_scores(candidates[overflow_idx])[:, None, :]
        )
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= (
                is_diverse[:, i, i + 1 :] | ~is_selected[:, i, None]
            )
        order = np.argsort(~is_selected, axis=1, kind="stable")
        nodes[overflow_idx] = np.take_along_axis(nodes[overflow_idx], order, axis=1)
        return nodes[:, :max_degree]
