"""Min-cost flow from token pools to source quotas, with a convex cost per pool."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Mapping

# A pool's cost is piecewise linear, with this many pieces for each full pass over it.
PIECES_PER_PASS = 16

Arc = tuple[int, int]


def route(
    pool_sizes: Mapping[int, int],
    quotas: Mapping[int, int],
    arcs: Iterable[Arc],
    max_passes: float,
) -> dict[Arc, int]:
    """Compute a min-cost max-flow from pools to quotas and return the token count on each (pool, source) arc.

    The per-token cost of the n-th piece is the same for every pool and increases with n. All other arcs
    have zero cost, so any augmenting path from the cheapest remaining piece is a shortest path. Successive
    shortest paths therefore reduces to adding capacity one piece at a time and augmenting until no path
    remains. The flow is optimal for any such convex cost, so no explicit cost function is needed.
    """
    flow = dict.fromkeys(sorted(arcs), 0)
    sources_by_pool = defaultdict(list)
    pools_by_source = defaultdict(list)
    for pool, source in flow:
        sources_by_pool[pool].append(source)
        pools_by_source[source].append(pool)
    outflow = dict.fromkeys(sources_by_pool, 0)
    unmet_demand = dict(quotas)
    # A pool with no augmenting path to an unmet quota never gains one later.
    blocked_pools: set[int] = set()

    def find_augmenting_path(start_pool: int) -> list[Arc]:
        """Return the arcs from an unmet quota back to the pool. Arcs at odd indices are reverse residual arcs."""
        predecessors: dict[int, tuple[int, int] | None] = {start_pool: None}
        queue = deque([start_pool])
        visited_sources = set()
        while queue:
            pool = queue.popleft()
            for source in sources_by_pool[pool]:
                if unmet_demand[source]:
                    path = [(pool, source)]
                    while prev_arc := predecessors[path[-1][0]]:
                        path += [(path[-1][0], prev_arc[1]), prev_arc]
                    return path
                if source not in visited_sources:
                    visited_sources.add(source)
                    for next_pool in pools_by_source[source]:
                        if (
                            flow[next_pool, source]
                            and next_pool not in predecessors
                            and next_pool not in blocked_pools
                        ):
                            predecessors[next_pool] = (pool, source)
                            queue.append(next_pool)
        blocked_pools.update(predecessors)
        return []

    for piece in range(1, math.ceil(max_passes * PIECES_PER_PASS) + 1):
        for pool in sources_by_pool:
            capacity = math.floor(
                pool_sizes[pool] * min(piece / PIECES_PER_PASS, max_passes)
            )
            while (
                outflow[pool] < capacity
                and pool not in blocked_pools
                and (path := find_augmenting_path(pool))
            ):
                bottleneck = min(
                    capacity - outflow[pool],
                    unmet_demand[path[0][1]],
                    *[flow[arc] for arc in path[1::2]],
                )
                for idx, arc in enumerate(path):
                    flow[arc] += -bottleneck if idx % 2 else bottleneck
                outflow[pool] += bottleneck
                unmet_demand[path[0][1]] -= bottleneck
    return flow
