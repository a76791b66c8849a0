"""Hidden-Markov map matching of trajectories, scored with DataFrame joins.

Scoring is relational: candidates of consecutive fixes are joined (at most
k * k rows per step), route lengths come from a join with the bounded
shortest-path table, and observation and transition costs are column
arithmetic.  Only the least-cost path search runs in Python, on blocks of a
trajectory, so that no task needs to hold a long one.

Costs are integers in millionths so equal-cost paths compare exactly; ties
go to the smallest edge-id sequence.  The search runs backwards: the best
suffix from a state is compared on cost and then on the next edge id, which
is exactly the lexicographic order because the candidates of one fix have
distinct edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.config import MatchConfig
from roadspeed.functions.geo import hypot
from roadspeed.session import stage

COST_SCALE = 1_000_000
#: Costs from here on mean that there is no path; two of them still fit a 64-bit integer.
NO_PATH = 1 << 60
#: Stands for the edge after a trajectory's end, and for places that no candidate fills.
NO_EDGE = -(1 << 62)
#: What the choice between the ways through a block needs, and the row of a block without any.
PATH_COLUMNS = ["start_edge", "exit_edge", "leaves", "cost", "rank"]
NO_WAY = (NO_EDGE, NO_EDGE, False, NO_PATH, -1, [], [])


def score_candidates(cands: DataFrame, cfg: MatchConfig = MatchConfig()) -> DataFrame:
    """Add ``obs_cost``: 0.5 * (dist_m / gps_error)^2 in integer millionths."""
    z = F.col("dist_m") / F.lit(cfg.gps_error_m)
    return cands.withColumn("obs_cost", F.round(F.lit(0.5 * COST_SCALE) * z * z).cast("long"))


def score_transitions(steps: DataFrame, cands: DataFrame, graph: DataFrame, dist: DataFrame,
                      keys: list[str], cfg: MatchConfig = MatchConfig()) -> DataFrame:
    """Feasible moves between candidates of consecutive fixes with their cost.

    ``steps`` has the group ``keys``, point_idx, x, y, ts and prev_point_idx,
    prev_x, prev_y, prev_ts of the previous fix (null for the first).
    ``cands`` has keys, point_idx, edge_id, offset_m.  ``graph`` has edge_id,
    source, target, length_m; ``dist`` has src, dst, dist_m.
    """
    # One row per fix with all its candidates, so that each pair of fixes is joined only once.
    edge_info = graph.select("edge_id", "source", "target", "length_m")
    places = cands.select(*keys, "point_idx", "edge_id", "offset_m").join(edge_info, "edge_id").groupBy(*keys, "point_idx").agg(
        F.collect_list(F.struct("edge_id", "offset_m", "source", "target", "length_m")).alias("_places"))
    pairs = steps.filter(F.col("prev_point_idx").isNotNull()).select(
        *keys,
        F.col("prev_point_idx").alias("a_idx"),
        F.col("point_idx").alias("b_idx"),
        hypot(F.col("x") - F.col("prev_x"), F.col("y") - F.col("prev_y")).alias("_straight"),
        ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6).alias("_dt"),
    )
    a = places.select(*keys, F.col("point_idx").alias("a_idx"), F.col("_places").alias("_from"))
    b = places.select(*keys, F.col("point_idx").alias("b_idx"), F.col("_places").alias("_into"))
    pair = [*keys, "a_idx", "b_idx", "_straight", "_dt"]
    moves = (
        pairs.join(a, [*keys, "a_idx"]).join(b, [*keys, "b_idx"])
        .select(*pair, "_into", F.inline("_from").alias("a_edge", "a_off", "_a_source", "a_target", "a_len"))
        .select(*pair, "a_edge", "a_off", "a_target", "a_len",
                F.inline("_into").alias("b_edge", "b_off", "b_source", "_b_target", "_b_len"))
    )
    moves = moves.join(
        dist.select(F.col("src").alias("a_target"), F.col("dst").alias("b_source"), F.col("dist_m").alias("_net")),
        ["a_target", "b_source"],
        "left",
    )
    same = F.col("a_edge") == F.col("b_edge")
    forward = F.col("b_off") - F.col("a_off")
    between = F.when(F.col("a_target") == F.col("b_source"), F.lit(0.0)).otherwise(F.col("_net"))
    via_network = F.col("a_len") - F.col("a_off") + between + F.col("b_off")
    route = F.when(same & (forward >= 0), forward).when(same & (-forward <= cfg.jitter_m), F.lit(0.0)).otherwise(
        via_network
    )
    s = F.greatest(F.col("_straight"), F.lit(0.001))
    limit = F.lit(cfg.factor * cfg.vmax_mps) * F.greatest(F.col("_dt"), F.lit(1.0))
    feasible = (
        F.col("route_m").isNotNull()
        & (F.col("route_m") <= cfg.max_route_m)
        & (F.col("_dt").isNull() | (F.col("route_m") <= limit))
    )
    return (
        moves.withColumn("route_m", route)
        .withColumn("feasible", feasible)
        .withColumn("trans_cost", F.round(F.log(F.greatest(F.col("route_m"), s) / s) * COST_SCALE).cast("long"))
        .select(*keys, "a_idx", "a_edge", "b_idx", "b_edge", "route_m", "feasible", "trans_cost")
    )


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """Each run of equal ``keys`` in a sorted stream of frames, as the key and its columns.

    A run may reach over several frames; no more than one run and one frame
    are held at a time.
    """
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if rest.empty:
            continue
        columns = {c: rest[c].to_numpy() for c in rest.columns}
        new = np.zeros(len(rest), dtype=bool)
        for k in keys:
            new[1:] |= columns[k][1:] != columns[k][:-1]
        starts = [0, *np.flatnonzero(new)]
        for lo, hi in zip(starts, starts[1:]):
            yield tuple(columns[k][lo] for k in keys), {c: v[lo:hi] for c, v in columns.items()}
        rest = rest.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield tuple(rest[k].iloc[0] for k in keys), {c: rest[c].to_numpy() for c in rest.columns}


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], least: int = 200_000) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of about ``least`` rows that hold whole runs of equal ``keys``, and where each run starts.

    The stream is sorted by ``keys``.  A frame is longer only if one run is.
    """
    held, count = [], 0
    for frame in chain(frames, [None]):
        if frame is not None:
            held.append(frame)
            count += len(frame)
            if count < least:
                continue
        if not count:
            continue
        rows = pd.concat(held, ignore_index=True)
        new = np.zeros(len(rows), dtype=bool)
        for k in keys:
            column = rows[k].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        starts = np.concatenate(([0], np.flatnonzero(new)))
        if frame is None:
            yield rows, starts
        else:
            if len(starts) > 1:
                yield rows.iloc[:starts[-1]], starts[:-1]
            held = [rows.iloc[starts[-1]:]]
            count = len(held[0])


def _place_in_run(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows: the number of each row's run of equal ``keys``, and its place in there."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    run = np.cumsum(new) - 1
    return run, np.arange(len(new)) - np.flatnonzero(new)[run]


def block_paths(rows: dict[str, np.ndarray], of: np.ndarray, blocks: int) -> Iterator[tuple]:
    """Least-cost paths through many blocks at once, for each block one for each pair
    of a first candidate and a candidate of the fix that follows the block.

    ``rows`` has the blocks' fixes (kind -1: a_idx), candidates (kind 0: also
    a_edge, cost) and feasible moves (kind 1: also b_idx, b_edge); ``of`` is the
    number of each row's block, from 0 to ``blocks``.  A fix without a candidate
    closes its block.  Yields (block, start_edge, exit_edge, leaves, cost, rank,
    steps, edges); a block that no move leaves has ``leaves`` false, and one
    that cannot be crossed has no paths.  ``rank`` orders the paths of one
    start by their edge ids, so that ties can be settled without the paths.
    """
    kind = rows["kind"]
    open_block = np.ones(blocks, dtype=bool)
    fix = (of.astype(np.int64) << 32) + rows["a_idx"]
    open_block[of[kind < 0][~np.isin(fix[kind < 0], fix[kind == 0])]] = False
    cand, move = (np.flatnonzero((kind == k) & open_block[of]) for k in (0, 1))
    if not len(cand):
        return
    cand = cand[np.lexsort((rows["a_edge"][cand], rows["a_idx"][cand], of[cand]))]
    step_of, slot = _place_in_run(of[cand], rows["a_idx"][cand])
    first = slot == 0
    step_block, steps = of[cand][first], rows["a_idx"][cand][first].astype(np.int64)
    here = np.unique(step_block)
    n = np.bincount(step_block, minlength=blocks)[here]
    # The steps of a block lie in a row, and after them one for the fix that follows the block.
    begin = np.cumsum(n + 1) - (n + 1)
    at_step = np.arange(len(steps)) + np.searchsorted(here, step_block)

    a_edge, b_edge = rows["a_edge"][move], rows["b_edge"][move]
    from_step = np.searchsorted(fix[cand][first], fix[move])
    move_block = np.searchsorted(here, of[move])
    out = np.flatnonzero(rows["b_idx"][move] > steps[np.cumsum(n) - 1][move_block])
    exit_block, exit_edge = np.unique(np.stack([move_block[out], b_edge[out]]), axis=1).astype(np.int64)
    exit_slot = _place_in_run(exit_block)[1] if len(exit_block) else exit_block
    exits = np.bincount(exit_block, minlength=len(here))
    ends = max(int(exits.max()), 1)
    k = max(int(slot.max()) + 1, ends)

    edges = np.full((len(steps) + len(here), k), NO_EDGE, dtype=np.int64)
    edges[at_step[step_of], slot] = rows["a_edge"][cand]
    edges[(begin + n)[exit_block], exit_slot] = exit_edge
    obs = np.full(edges.shape, NO_PATH, dtype=np.int64)
    obs[at_step[step_of], slot] = rows["cost"][cand]
    trans = np.full((*edges.shape, k), NO_PATH, dtype=np.int64)
    at = at_step[from_step]
    trans[at, (edges[at] == a_edge[:, None]).argmax(axis=1), (edges[at + 1] == b_edge[:, None]).argmax(axis=1)] = rows["cost"][move]
    trans[(begin + n - 1)[exits == 0], :, 0] = 0

    # Longest blocks first: those that have an i-th step are then the first so many.
    order = np.argsort(-n, kind="stable")
    begin_by, n_by = begin[order], n[order]
    having = [int(h) for h in np.searchsorted(-n_by, -np.arange(n_by[0]), side="left")]
    is_end = np.arange(ends) < np.maximum(exits[order], 1)[:, None]
    best = np.where(np.eye(k, ends, dtype=bool) & is_end[:, None, :], 0, NO_PATH)
    follow = np.empty((len(edges), k, ends), dtype=np.int64)
    for i, m in enumerate(having):
        now = begin_by[:m] + n_by[:m] - 1 - i
        total = trans[now][:, :, :, None] + best[:m, None, :, :]
        follow[now] = total.argmin(axis=2)  # the first minimum has the smallest next edge id
        best[:m] = np.minimum(obs[now][:, :, None] + total.min(axis=2), NO_PATH)
    place = np.empty_like(follow)
    place[begin] = np.arange(k)[:, None]
    for i, m in enumerate(having):
        now = begin_by[:m] + i
        place[now + 1] = np.take_along_axis(follow[now], place[now], axis=1)
    paths = np.take_along_axis(edges, place.reshape(len(edges), -1), axis=1).reshape(place.shape)

    own_steps = np.split(rows["a_idx"][cand][first], np.cumsum(n)[:-1])
    starts = edges[begin_by] != NO_EDGE
    for g, start in zip(*np.nonzero(starts & (best < NO_PATH).any(axis=2))):
        b, lo = order[g], begin_by[g]
        ways, leaves = paths[lo:lo + n_by[g], start], exits[b] > 0
        open_ends = np.flatnonzero(best[g, start] < NO_PATH)
        if len(open_ends) > 1:
            open_ends = sorted(open_ends, key=lambda e: paths[lo:lo + n_by[g] + 1, start, e].tolist())
        for rank, e in enumerate(open_ends):
            yield (here[b], edges[lo, start], edges[lo + n_by[g], e] if leaves else NO_EDGE, leaves, best[g, start, e],
                   rank, own_steps[b], ways[:, e])


def chosen_paths(rows: dict[str, np.ndarray]) -> list[tuple[int, int, int]]:
    """Which path each block of one trajectory takes: (block, start_edge, exit_edge).

    ``rows`` has what ``block_paths`` tells of every block, last block first.
    Nothing is returned when no chain of paths crosses all blocks.
    """
    to_go = {NO_EDGE: (0, NO_EDGE)}  # edge of the next block's first fix: cost from there, exit taken
    taken, last = [], True
    blocks = rows["block"]
    bounds = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
    for lo, hi in zip(bounds, bounds[1:]):
        best: dict[int, tuple[int, int, int]] = {}
        for start, leave, leaves, cost, rank in zip(*(rows[c][lo:hi].tolist() for c in PATH_COLUMNS)):
            if rank < 0 or leaves == last or leave not in to_go:
                continue
            found = (cost + to_go[leave][0], rank, leave)
            if start not in best or found < best[start]:
                best[start] = found
        if not best:
            return []
        to_go, last = {start: (cost, leave) for start, (cost, _, leave) in best.items()}, False
        taken.append((int(blocks[lo]), to_go))
    edge, out = min(to_go, key=lambda e: (to_go[e][0], e)), []
    for block, ways in reversed(taken):
        out.append((block, edge, ways[edge][1]))
        edge = ways[edge][1]
    return out


def best_paths(cands: DataFrame, moves: DataFrame, keys: list[str], key_types: list[T.DataType],
               block_fixes: int = 1024) -> DataFrame:
    """One chosen edge per fix of each trajectory that has a feasible path.

    ``cands`` has keys, point_idx, edge_id and obs_cost, and for fixes that may
    have no candidate a row without edge_id; ``moves`` has keys and the scored moves.  A trajectory is cut
    into blocks of ``block_fixes`` point numbers, which Spark spreads over the
    tasks whatever trajectory they belong to.  Each block yields the cost of
    every way through it; a search over those few numbers picks one way per
    block.  The width of the blocks changes no row.
    """
    key_fields = [T.StructField(k, t) for k, t in zip(keys, key_types)]
    long, whole = T.LongType(), T.IntegerType()
    block_schema = T.StructType([
        *key_fields, T.StructField("block", whole), T.StructField("start_edge", long), T.StructField("exit_edge", long),
        T.StructField("leaves", T.BooleanType()), T.StructField("cost", long), T.StructField("rank", whole),
        T.StructField("steps", T.ArrayType(whole)), T.StructField("edges", T.ArrayType(long)),
    ])
    choice_schema = T.StructType([*key_fields, *block_schema.fields[len(keys):len(keys) + 3]])
    block_key = [*keys, "block"]

    def cross_blocks(frames):
        values = block_schema.fieldNames()[len(block_key):]
        for frame, starts in whole_groups(frames, block_key):
            of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(frame)]))
            rows = {c: frame[c].to_numpy() for c in frame.columns if c not in block_key}
            found = list(block_paths(rows, of, len(starts)))
            closed = np.setdiff1d(np.arange(len(starts)), [path[0] for path in found])
            found += [(block, *NO_WAY) for block in closed]
            keyed = frame[block_key].iloc[starts[[path[0] for path in found]]].reset_index(drop=True)
            yield keyed.join(pd.DataFrame([path[1:] for path in found], columns=values))

    def choose(frames):
        names = choice_schema.fieldNames()
        for batch in _batches(sorted_groups(frames, keys)):
            yield pd.DataFrame([(*key, *way) for key, rows in batch for way in chosen_paths(rows)], columns=names)

    def block_of(idx: str):
        return F.floor(F.col(idx) / block_fixes).cast("int").alias("block")

    zero = F.lit(0).cast("long")
    states = cands.select(
        *keys, block_of("point_idx"), F.when(F.col("edge_id").isNull(), -1).otherwise(0).alias("kind"),
        F.col("point_idx").alias("a_idx"), F.coalesce("edge_id", zero).alias("a_edge"),
        F.lit(0).alias("b_idx"), zero.alias("b_edge"), F.coalesce("obs_cost", zero).alias("cost"))
    steps = moves.filter("feasible").select(
        *keys, block_of("a_idx"), F.lit(1).alias("kind"), "a_idx", "a_edge", "b_idx", "b_edge",
        F.col("trans_cost").alias("cost"))
    blocks = stage(
        states.unionByName(steps).repartition(*block_key).sortWithinPartitions(*block_key)
        .mapInPandas(cross_blocks, block_schema), "path-blocks")
    ways = (
        blocks.select(*block_key, *PATH_COLUMNS).repartition(*keys)
        .sortWithinPartitions(*keys, F.desc("block")).mapInPandas(choose, choice_schema))
    fixes = blocks.join(ways, [*block_key, "start_edge", "exit_edge"])
    return fixes.select(*keys, F.explode(F.arrays_zip("steps", "edges")).alias("_fix")).select(
        *keys, F.col("_fix.steps").alias("point_idx"), F.col("_fix.edges").alias("edge_id"))


def _batches(groups: Iterator, size: int = 64) -> Iterator[list]:
    """Lists of up to ``size`` groups, so that a result frame is made for many at once."""
    while batch := list(islice(groups, size)):
        yield batch
