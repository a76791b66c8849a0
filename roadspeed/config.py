"""Parameters of the road-speed jobs, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TrajectoryConfig:
    """How a vehicle's occupied fixes are cut into trajectories.

    gap_s: a gap of at least this many seconds starts a new trajectory.
    min_points: trajectories with fewer fixes are dropped.
    wrap_days: legacy rule that reduces each gap modulo one day first.
    bucket_s: width of the time buckets used to spread one vehicle's fixes
        over many tasks.
    bucket_rows: a bucket with more fixes of one vehicle is cut finer.
    task_rows: about how many fixes one task sorts at most.  These three
        change only the physical plan, never the result.
    """

    gap_s: float = 180.0
    min_points: int = 3
    wrap_days: bool = False
    bucket_s: int = 3600
    bucket_rows: int = 100_000
    task_rows: int = 200_000

    def with_(self, **kw) -> "TrajectoryConfig":
        return replace(self, **kw)


@dataclass(frozen=True)
class MatchConfig:
    """Map-matching parameters.

    radius_m: candidate search radius around a fix.
    k: candidates kept per fix.
    gps_error_m: standard deviation of the position error.
    vmax_mps, factor: a move between fixes dt seconds apart may not be
        longer than factor * vmax_mps * max(dt, 1) metres.
    max_route_m: upper bound on any move and on the shortest-path table.
    jitter_m: a backward move on one edge of at most this is length 0.
    cell_m: grid cell size of the spatial join.
    zone: UTM zone used for every point.
    """

    radius_m: float = 100.0
    k: int = 4
    gps_error_m: float = 0.5
    vmax_mps: float = 60.0
    factor: float = 1.5
    max_route_m: float = 5000.0
    jitter_m: float = 10.0
    cell_m: float = 100.0
    zone: int = 49

    def with_(self, **kw) -> "MatchConfig":
        return replace(self, **kw)


SLOT_S = 300
UTM49_EPSG = 32649
