"""Per-block PageRank iteration: two sparse products, one before and one after the Spark shuffle."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

# Maps each output rank of an iteration to its input rank and restart weight (a column name or a constant).
Step = Mapping[str, tuple[str, str | float]]

# Each block has two routes to each peer: route `peer` for regular links and `n_blocks + peer` for hub links.
TOPOLOGY_SCHEMA = "block int, route int, vertices binary, sizes binary, opens binary, slots binary, weights binary"
MESSAGE_SCHEMA = "block int, route int, cells binary"

# Per-block metrics for a tracked rank: sum, maximum, sum over dangling vertices, and L1 change.
N_METRICS = 4

# Reserved routes on which a block sends its metrics and retained state to itself.
_FIGURES, _KEPT = -2, -1

# Per route: the channel count. Per link: whether it starts a channel, its local vertex index, and its edge count.
_LINK_DTYPES = {
    "sizes": np.int64,
    "opens": np.bool_,
    "slots": np.int32,
    "weights": np.float64,
}


def build_block_topology(links: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize a block's links as `TOPOLOGY_SCHEMA` rows: one local row and one for each route's destination.

    A channel groups the links that share a (route, via). Destination rows list channel endpoints in order,
    so messages can omit vertex ids. For hub routes, they also hold each hub's edge count into this block.
    """
    if links["vertex_id"].null_count or links["via"].null_count:
        raise ValueError("an edge must have both its ends")
    block_id = links["block"][0].as_py()
    vertices, slots = np.unique(links["vertex_id"].to_numpy(), return_inverse=True)
    routes, via_ids, weights = (
        links[name].to_numpy() for name in ("route", "via", "weight")
    )
    order = np.lexsort((slots, via_ids, routes))
    order = order[weights[order] > 0]
    routes = routes[order]
    via_ids = via_ids[order]
    weights = weights[order]
    slots = slots[order]
    is_channel_start = (np.diff(routes, prepend=-1) != 0) | (
        np.diff(via_ids, prepend=0) != 0
    )
    channel_counts = np.bincount(routes[is_channel_start], minlength=2 * n_blocks)
    arrays = zip(
        _LINK_DTYPES.items(),
        (channel_counts, is_channel_start, slots, weights),
        strict=True,
    )
    serialized = {
        name: values.astype(dtype).tobytes() for (name, dtype), values in arrays
    }
    rows = [
        {
            "block": block_id,
            "route": _KEPT,
            "vertices": _delta_encode(vertices),
            **serialized,
        }
    ]
    n_edges = _split_by_route(
        np.bincount(np.cumsum(is_channel_start) - 1, weights), channel_counts
    )
    for route, endpoints in _split_by_route(
        via_ids[is_channel_start], channel_counts
    ).items():
        hub_edges = n_edges[route].tobytes() if route >= n_blocks else b""
        rows.append(
            {
                **_route_destination(route, block_id, n_blocks),
                "vertices": _delta_encode(endpoints),
                "weights": hub_edges,
            }
        )
    return _build_routed_table(rows, "vertices", *_LINK_DTYPES)


class RankBlock:
    """A block's topology. Vertex state maps column names to arrays aligned with the sorted `vertices`.

    Outgoing sums are quantized to multiples of `grain`; 0 disables quantization. Metrics are recorded in
    `figures` for each rank that an iteration both retains and recomputes.
    """

    def __init__(self, topology: pa.Table, grain: float = 0.0):
        self.grain, self.figures = grain, []
        local, *peers = topology.sort_by("route").to_pylist()
        sizes, is_start, slots, weights = (
            np.frombuffer(local[name], dtype) for name, dtype in _LINK_DTYPES.items()
        )
        self.own = local["block"]
        self.n_blocks = len(sizes) // 2
        self.vertices = _delta_decode(local["vertices"])
        self.sizes = sizes[: self.n_blocks]
        channels = np.cumsum(is_start) - 1
        n_regular = np.searchsorted(channels, self.sizes.sum())
        self.outgoing = channels[:n_regular], slots[:n_regular], weights[:n_regular]
        self.from_hubs = (
            channels[n_regular:] - self.sizes.sum(),
            slots[n_regular:],
            weights[n_regular:],
        )
        endpoints = {
            row["route"]: np.searchsorted(self.vertices, _delta_decode(row["vertices"]))
            for row in peers
        }
        self.targets = np.concatenate(
            [
                slots[:0],
                *(endpoints[route] for route in endpoints if route < self.n_blocks),
            ]
        )
        self.hubs = {
            route: endpoints[route] for route in endpoints if route >= self.n_blocks
        }
        self.hub_edges = np.frombuffer(b"".join(row["weights"] for row in peers))

    def out_degrees(self) -> pa.Table:
        """Return (vertex_id, out_degree) for the block's vertices, including those with no outgoing edges."""
        _, slots, weights = self.outgoing
        sources = np.concatenate([slots, *self.hubs.values()])
        n_edges = np.concatenate([weights, self.hub_edges])
        degrees = np.bincount(sources, n_edges, len(self.vertices))
        return pa.table(
            {"vertex_id": self.vertices, "out_degree": degrees.astype(np.int64)}
        )

    def state_of(self, rows: pa.Table, names: Sequence[str]) -> dict[str, np.ndarray]:
        if not np.array_equal(
            (rows := rows.sort_by("vertex_id"))["vertex_id"].to_numpy(), self.vertices
        ):
            raise ValueError(
                "ranks must have exactly one row for each vertex of the graph"
            )
        return {name: rows[name].to_numpy().astype(np.float64) for name in names}

    def rows_of(self, state: Mapping[str, np.ndarray]) -> pa.Table:
        """Return one row per vertex, with the block's metrics in the first row's `figures` column."""
        offsets = np.minimum(
            np.arange(len(self.vertices) + 1, dtype=np.int32), 1
        ) * len(self.figures)
        metrics = pa.ListArray.from_arrays(
            offsets, pa.array(self.figures, pa.float64())
        )
        return pa.table({"vertex_id": self.vertices, **state, "figures": metrics})

    def send(
        self, state: Mapping[str, np.ndarray], step: Step, keep_cols: Sequence[str]
    ) -> pa.Table:
        """Build `MESSAGE_SCHEMA` rows with the partial sums for each linked block and this block's `keep_cols`."""
        channels, slots, weights = self.outgoing
        contribs = np.array([state[rank] for rank, _ in step.values()]) / np.maximum(
            state["out_degree"], 1
        )
        sums = np.array(
            [np.bincount(channels, weights * contrib[slots]) for contrib in contribs]
        )
        payloads = _split_by_route(sums, self.sizes) | {
            route: contribs[:, hubs] for route, hubs in self.hubs.items()
        }
        if self.grain:
            payloads = {
                route: np.rint(payload / self.grain) * self.grain
                for route, payload in payloads.items()
            }
        messages = [
            {
                **_route_destination(route, self.own, self.n_blocks),
                "cells": _encode_byte_planes(payloads[route]),
            }
            for route in payloads
        ]
        for route, cells in (
            (_KEPT, [state[name] for name in keep_cols]),
            (_FIGURES, self.figures),
        ):
            messages.append(
                {"block": self.own, "route": route, "cells": np.array(cells).tobytes()}
            )
        return _build_routed_table(messages, "cells")

    def receive(
        self, messages: pa.Table, step: Step, keep_cols: Sequence[str], reset: float
    ) -> dict[str, np.ndarray]:
        """Aggregate the messages sent to this block and return the state after `step`."""
        channels, slots, weights = self.from_hubs
        metric_bytes, state_bytes, *payloads = messages.sort_by("route")[
            "cells"
        ].to_pylist()
        self.figures = np.frombuffer(metric_bytes).tolist()
        state = dict(
            zip(
                keep_cols,
                np.frombuffer(state_bytes).reshape(len(keep_cols), -1),
                strict=True,
            )
        )
        sums = np.hstack(
            [
                _decode_byte_planes(payload).reshape(len(step), -1)
                for payload in payloads or [b""]
            ]
        )
        for (name, (_, restart)), received in zip(step.items(), sums, strict=True):
            regular_contribs, hub_contribs = np.split(received, [len(self.targets)])
            hub_inflow = np.bincount(
                slots, weights * hub_contribs[channels], len(self.vertices)
            )
            inflow = (
                np.bincount(self.targets, regular_contribs, len(self.vertices))
                + hub_inflow
            )
            rank = (
                reset * (state[restart] if isinstance(restart, str) else restart)
                + (1 - reset) * inflow
            )
            if name in keep_cols:
                dangling_ranks = rank[state["out_degree"] == 0]
                abs_change = np.abs(rank - state[name])
                self.figures += [
                    rank.sum(),
                    rank.max(),
                    dangling_ranks.sum(),
                    abs_change.sum(),
                ]
            state[name] = rank
        return state


def _split_by_route(values: np.ndarray, sizes: np.ndarray) -> dict[int, np.ndarray]:
    """Split per-channel values by route, omitting empty routes."""
    return {
        route: part
        for route, part in enumerate(np.split(values, np.cumsum(sizes)[:-1], axis=-1))
        if part.size
    }


def _route_destination(route: int, block_id: int, n_blocks: int) -> dict[str, int]:
    """Return the destination block of a route from `block_id`, and the route's id at that destination."""
    peer = route % n_blocks
    return {"block": peer, "route": route - peer + block_id}


def _build_routed_table(
    rows: Sequence[Mapping[str, int | bytes]], *binary_cols: str
) -> pa.Table:
    fields = {"block": pa.int32(), "route": pa.int32()} | dict.fromkeys(
        binary_cols, pa.binary()
    )
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _delta_encode(ids: np.ndarray) -> bytes:
    """Delta-encode sorted ids, since the smaller values compress better."""
    return _encode_byte_planes(np.diff(ids, prepend=0))


def _delta_decode(deltas: bytes) -> np.ndarray:
    return np.cumsum(_decode_byte_planes(deltas).view(np.int64))


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Group the bytes of 64-bit values by position, so unused bytes form runs that compress well."""
    return values.flatten().view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(planes, np.uint8).reshape(8, -1).T.tobytes())
