"""A cover tree for largest inner products within bounds.

Vectors get one more component that brings them all to one length, so that they
lie on a sphere and a large inner product with a query means a small angle.  A
node holds a centre and the largest distance from it to anything below, its
covering radius; the centres below a node lie further apart than half that
radius.  Centre and radius bound the angle, and thereby the product, of all
vectors below.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Nodes with no more vectors than this are not divided.
LEAF = 32


class Sphere:
    """The sphere that all vectors are brought to, and the bounds that it gives."""

    def __init__(self, radius: float):
        self.radius = max(float(radius), 1.0)

    def lifted(self, points: np.ndarray) -> np.ndarray:
        rest = self.radius**2 - (points.astype(np.float64) ** 2).sum(axis=1)
        return np.column_stack([points, np.sqrt(np.maximum(rest, 0))])

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distance of every lifted vector of ``a`` from every one of ``b``."""
        return np.sqrt(np.maximum(2 * self.radius**2 - 2 * (a @ b.T), 0))

    def bounds(self, query: np.ndarray, centres: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that vectors within ``reach`` of each centre can have with a query.

        Both are set wider by what rounding may cost.
        """
        longest = float(np.linalg.norm(query)) * self.radius
        if not longest:
            return np.zeros(len(centres)), np.zeros(len(centres))
        angle = np.arccos(np.clip(centres[:, :-1] @ query / longest, -1, 1))
        spread = 2 * np.arcsin(np.clip(reach / (2 * self.radius), 0, 1)) + 1e-7
        slack = 0.5 + 1e-9 * longest
        return (longest * np.cos(np.minimum(angle + spread, np.pi)) - slack,
                longest * np.cos(np.maximum(angle - spread, 0)) + slack)


def products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    largest = float(np.abs(points).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if largest < 2**53:  # floats hold every sum exactly, and multiply faster
        return (points.astype(np.float64, copy=False) @ query.astype(np.float64)).astype(np.int64)
    return points.astype(np.int64) @ query.astype(np.int64)


class CoverTree:
    """All vectors of one block; ``order`` decides between equal products, the smaller first."""

    def __init__(self, points: np.ndarray, order: np.ndarray, sphere: Sphere):
        self.sphere, self.order = sphere, order
        self.buckets: list[np.ndarray] = []  # vectors that each node verifies itself
        self.points: list[np.ndarray] = []
        self.below: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # children: node, centre, covering radius
        lifted = sphere.lifted(points)
        small = float(np.abs(points).max(initial=0)) ** 2 * points.shape[1] < 2**53
        open_nodes = [(0, np.arange(len(points)))]
        count = 1
        while open_nodes:
            _, members = open_nodes.pop(0)
            bucket, groups = self._divide(lifted, members)
            self.buckets.append(bucket)
            self.points.append(points[bucket].astype(np.float64) if small else points[bucket])
            children = np.arange(count, count + len(groups))
            centres = lifted[[g[0] for g in groups]] if groups else lifted[:0]
            reach = np.array([sphere.distances(lifted[g[:1]], lifted[g]).max() for g in groups])
            self.below.append((children, centres, reach))
            open_nodes += zip(children, groups)
            count += len(groups)

    def _divide(self, lifted: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Cover ``members`` by balls of half their radius around some of them.

        Balls with one vector go into the node's own bucket.  Each of the others
        starts with its centre.
        """
        reach = self.sphere.distances(lifted[members[:1]], lifted[members])[0].max() if len(members) else 0.0
        if len(members) <= LEAF or reach <= 1e-6 * self.sphere.radius:
            return members, []
        bucket, groups = [], []
        left = members
        while len(left):
            near = self.sphere.distances(lifted[left[:64]], lifted[left]) <= reach / 2
            free = np.ones(len(left), bool)
            for i in range(min(64, len(left))):
                if free[i]:
                    near[i, i] = True
                    ball = np.flatnonzero(near[i] & free)
                    free[ball] = False
                    if len(ball) == 1:
                        bucket.append(left[i])
                    else:
                        groups.append(np.append(left[i], left[ball[ball != i]]))
            left = left[free]
        return np.array(bucket, np.int64), groups

    def best(self, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high`` the ``k`` allowed vectors with the largest products in it.

        Returns their indices and products, best first.  Nodes are taken by
        their greatest possible product.  One is skipped when, for every window,
        it lies above it, or below it or the ``k`` products found so far.
        """
        low = low.astype(np.float64)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in low]
        queue = [(-np.inf, 0, np.inf, -np.inf)]
        while queue:
            _, node, greatest, least = heapq.heappop(queue)
            if not ((greatest >= low) & (least <= high)).any():
                continue
            bucket = self.buckets[node]
            if len(bucket):
                score = products(self.points[node], query)
                may = allowed[bucket]
                for w in range(len(low)):
                    new = np.flatnonzero(may & (score >= low[w]) & (score <= high[w]))
                    if len(new):
                        index = np.append(found[w][0], bucket[new])
                        value = np.append(found[w][1], score[new])
                        first = np.lexsort((self.order[index], -value))[:k]
                        found[w] = index[first], value[first]
                        if len(first) == k:
                            low[w] = max(low[w], value[first[-1]])
            children, centres, reach = self.below[node]
            if len(children):
                least, greatest = self.sphere.bounds(query, centres, reach)
                for i in np.flatnonzero(((greatest[:, None] >= low) & (least[:, None] <= high)).any(axis=1)):
                    heapq.heappush(queue, (-greatest[i], int(children[i]), greatest[i], least[i]))
        return found
