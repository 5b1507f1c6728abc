"""Array-backed Burkhard-Keller trees (BK-trees) for vectorized search of 64-bit fingerprints."""

from dataclasses import dataclass

import numpy as np

from casemart.llm.batches import concat_ranges, find_run_starts

# An edge key is `parent * EDGES_PER_NODE + distance`. The stride is large enough that range
# searches never reach an adjacent node's edges.
EDGES_PER_NODE = 256


@dataclass(frozen=True)
class BKForest:
    """One BK-tree per bucket. Each node has at most one child per Hamming distance."""

    buckets: np.ndarray
    roots: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Build all trees level by level, skipping singleton buckets as they contain no pairs."""
        order = np.lexsort((fingerprints, buckets))
        sizes = np.diff(find_run_starts(buckets[order]), append=len(order))
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        fingerprints = fingerprints[order]
        roots = find_run_starts(buckets[order])

        pending = concat_ranges(roots + 1, sizes - 1)
        parents = np.repeat(roots, sizes - 1)
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            distances = hamming_distance(fingerprints[pending], fingerprints[parents])
            edge_keys = parents * EDGES_PER_NODE + distances
            new_edges, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = children[-1][inverse]
            pending, parents = pending[pending != parents], parents[pending != parents]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        edge_order = np.argsort(edges)
        return cls(
            buckets[order[roots]],
            roots,
            fingerprints,
            edges[edge_order],
            children[edge_order],
        )

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each fingerprint with those in its bucket's tree within Hamming distance `radius`.

        By the triangle inequality, only edges whose distance is within `radius` of the
        probe-to-node distance need to be traversed.
        """
        has_tree = np.isin(buckets, self.buckets)
        probes = fingerprints[has_tree]
        nodes = self.roots[np.searchsorted(self.buckets, buckets[has_tree])]
        matches = [(probes[:0], probes[:0])]
        while len(probes):
            distances = hamming_distance(probes, self.fingerprints[nodes])
            is_match = distances <= radius
            matches.append((probes[is_match], self.fingerprints[nodes[is_match]]))
            edge_keys = nodes * EDGES_PER_NODE + distances
            starts = np.searchsorted(self.edges, edge_keys - radius)
            counts = np.searchsorted(self.edges, edge_keys + radius, "right") - starts
            probes = np.repeat(probes, counts)
            nodes = self.children[concat_ranges(starts, counts)]
        return tuple(map(np.concatenate, zip(*matches)))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
