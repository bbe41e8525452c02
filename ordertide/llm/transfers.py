"""Plan byte transfers from old shards to new ones as a minimum-cost flow problem.

The network has a few arcs per shard and none per row, so it is solved before any data moves.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

from ordertide.errors import InputError

# Transfer cost per byte. Bytes that stay in their shard cost nothing.
SAME_ZONE_COST, CROSS_ZONE_COST = 1, 4


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from shard ``old`` to ``new``; a no-op if the two are equal."""

    old: int
    new: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Assign all bytes to the new shards, minimising data movement and cross-zone traffic."""
    if sum(sizes.values()) > sum(capacities):
        raise InputError(
            f"{sum(sizes.values())} bytes do not fit into {sum(capacities)}"
        )
    get_zone = (zones or {}).get
    new_zones = dict.fromkeys(map(get_zone, range(len(capacities))))
    arcs = []
    # Route transfers through one hub per destination zone to avoid an arc for every shard pair.
    for old_shard, size in sorted(sizes.items()):
        arcs.append(Arc(("source", None), ("old", old_shard), size, 0))
        if old_shard < len(capacities):
            arcs.append(Arc(("old", old_shard), ("new", old_shard), size, 0))
        for zone in new_zones:
            cost = SAME_ZONE_COST if zone == get_zone(old_shard) else CROSS_ZONE_COST
            arcs.append(Arc(("old", old_shard), ("hub", zone), size, cost))
    for new_shard, capacity in enumerate(capacities):
        arcs.append(Arc(("hub", get_zone(new_shard)), ("new", new_shard), capacity, 0))
        arcs.append(Arc(("new", new_shard), ("sink", None), capacity, 0))
    return _as_transfers(arcs, min_cost_flow(arcs, ("source", None), ("sink", None)))


def _as_transfers(arcs: Sequence[Arc], flows: Sequence[int]) -> list[Transfer]:
    """Match each hub's inflows to its outflows in FIFO order to keep the transfer count low."""
    transfers, inflows = [], defaultdict(deque)
    for ((tail_kind, tail), (head_kind, head), _, _), flow in zip(arcs, flows):
        if flow and (tail_kind, head_kind) == ("old", "new"):
            transfers.append(Transfer(tail, head, flow))
        elif flow and head_kind == "hub":
            inflows[head].append((tail, flow))
        while flow and tail_kind == "hub":
            old_shard, available = inflows[tail].popleft()
            transfers.append(Transfer(old_shard, head, min(available, flow)))
            if available > flow:
                inflows[tail].appendleft((old_shard, available - flow))
            flow = max(flow - available, 0)
    return transfers


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return each arc's flow in a minimum-cost maximum flow, using successive shortest paths."""
    # In the residual graph, arc n has forward arc 2n and reverse arc 2n + 1.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    outgoing = defaultdict(list)
    for arc in range(len(heads)):
        outgoing[heads[arc ^ 1]].append(arc)

    def find_shortest_path_arcs() -> dict[Hashable, deque]:
        # Break cost ties by hop count so that the resulting graph is acyclic.
        distances = {source: (0, 0)}
        queue = deque([source])

        def expand_node(node: Hashable) -> list[tuple[int, tuple[int, int]]]:
            cost, hops = distances[node]
            return [
                (arc, (cost + costs[arc], hops + 1))
                for arc in outgoing[node]
                if residual[arc]
            ]

        while queue:
            for arc, distance in expand_node(queue.popleft()):
                if heads[arc] not in distances or distance < distances[heads[arc]]:
                    distances[heads[arc]] = distance
                    queue.append(heads[arc])
        return {
            node: deque(
                arc
                for arc, distance in expand_node(node)
                if distance == distances[heads[arc]]
            )
            for node in distances
        }

    def push_flow(
        node: Hashable, limit: int, admissible_arcs: dict[Hashable, deque]
    ) -> int:
        if node == sink:
            return limit
        total_flow = 0
        while admissible_arcs[node] and total_flow < limit:
            arc = admissible_arcs[node][0]
            flow = push_flow(
                heads[arc], min(limit - total_flow, residual[arc]), admissible_arcs
            )
            residual[arc] -= flow
            residual[arc ^ 1] += flow
            total_flow += flow
            if total_flow < limit:
                admissible_arcs[node].popleft()
        return total_flow

    while sink in (admissible_arcs := find_shortest_path_arcs()):
        push_flow(source, sum(residual), admissible_arcs)
    return residual[1::2]
