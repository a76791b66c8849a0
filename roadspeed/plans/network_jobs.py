"""Road-network jobs: validation, derived tables and the shortest-path table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from roadspeed.operators import network as net
from roadspeed.operators.routing import saved_network_distances
from roadspeed.session import checkpoint_root, prepare
from roadspeed.sources.tables import road_edges


class Network:
    """Derived tables of one road network, built lazily and shared by a job."""

    def __init__(self, spark: SparkSession, edges: DataFrame, source_path: str | None = None):
        self.spark = spark
        self.edges = edges
        self.source_path = source_path
        self._usable = self._segments = self._graph = None

    @property
    def usable(self) -> DataFrame:
        if self._usable is None:
            self._usable = net.usable_edges(net.require_fields(self.edges)).persist()
        return self._usable

    @property
    def segments(self) -> DataFrame:
        if self._segments is None:
            self._segments = net.edge_segments(self.usable).persist()
        return self._segments

    @property
    def graph(self) -> DataFrame:
        if self._graph is None:
            self._graph = net.graph_edges(self.usable, self.segments).persist()
        return self._graph

    @property
    def vertices(self) -> DataFrame:
        return net.network_vertices(self.usable)

    def distances(self, max_route_m: float = 5000.0, path: str | None = None) -> DataFrame:
        """Bounded shortest-path table, saved and reused for the same network files."""
        if path is None:
            path = self._default_distance_path(max_route_m)
        return saved_network_distances(self.spark, self.graph, self.vertices, path, max_route_m)

    def _default_distance_path(self, max_route_m: float) -> str | None:
        if not self.source_path:
            return None
        files = (
            self.spark.read.parquet(self.source_path)
            .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            .distinct()
            .collect()
        )
        stamp = "|".join(sorted(f"{r[0]}:{r[1]}:{r[2]}" for r in files)) + f"|{max_route_m}|with-middle"
        digest = hashlib.sha1(stamp.encode()).hexdigest()[:16]
        return f"{checkpoint_root(self.spark)}/network_distances/{digest}"


def load_network(spark: SparkSession, data_dir: str) -> Network:
    path = f"{data_dir.rstrip('/')}/road_edges.parquet"
    return Network(spark, road_edges(spark, data_dir), source_path=path)


def network_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with a missing required field, broken geometry or ambiguous id."""
    prepare(spark)
    return net.network_problems(road_edges(spark, data_dir))


def network_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct nodes named by the network's rows."""
    prepare(spark)
    return net.vertex_count(road_edges(spark, data_dir))


def network_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph nodes with position and degrees."""
    prepare(spark)
    return load_network(spark, data_dir).vertices


def edge_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight pieces of each usable edge with offsets along it."""
    prepare(spark)
    return load_network(spark, data_dir).segments


def network_components_of(network: Network) -> DataFrame:
    return net.components_with_size(net.weak_components(network.usable))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the road graph (islands)."""
    prepare(spark)
    return network_components_of(load_network(spark, data_dir))


def network_distances(spark: SparkSession, data_dir: str, max_route_m: float = 5000.0) -> DataFrame:
    """Bounded shortest directed distances between road nodes."""
    prepare(spark)
    return load_network(spark, data_dir).distances(max_route_m).select("src", "dst", "dist_m")
