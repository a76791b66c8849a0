"""Road-network tiles stored as ESRI shapefiles, read into the edge table.

A tile is the ``.shp`` (geometry), ``.dbf`` (attributes) and optional
``.cpg`` (text encoding of the attributes) files sharing one path stem.
Spark reads the files as binary rows, brings the parts of each tile together
by stem, and each task decodes whole tiles: tiles are the unit of
parallelism and their size is bounded by the tiling, not by the network.
Decoding yields raw features (attribute text and vertices); typing the
attributes and deriving the edge columns are Spark expressions.

Only polyline shapes (plain, Z and M; x and y are kept) are roads; null
shapes give an empty geometry, which network validation reports.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.schemas import EDGE_COLUMNS, VERTEX

POLYLINE_TYPES = {3, 13, 23}
DEFAULT_ENCODING = "ISO-8859-1"

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("tile", T.StringType()),
        T.StructField("feature_idx", T.LongType()),
        T.StructField("shape_type", T.IntegerType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geom", T.ArrayType(VERTEX)),
    ]
)


def _shapes(data: bytes) -> list[tuple[int, list[tuple[float, float]]]]:
    """(shape type, vertices) per record of a .shp file; parts are joined in order."""
    if len(data) < 100 or struct.unpack(">i", data[:4])[0] != 9994:
        raise ValueError("not a shapefile main file")
    end = min(len(data), struct.unpack(">i", data[24:28])[0] * 2)
    out, pos = [], 100
    while pos + 8 <= end:
        length = struct.unpack(">i", data[pos + 4:pos + 8])[0] * 2
        body = data[pos + 8:pos + 8 + length]
        pos += 8 + length
        kind = struct.unpack("<i", body[:4])[0] if len(body) >= 4 else 0
        if kind not in POLYLINE_TYPES:
            out.append((kind, []))
            continue
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        first = 44 + 4 * n_parts
        xy = struct.unpack(f"<{2 * n_points}d", body[first:first + 16 * n_points])
        out.append((kind, list(zip(xy[0::2], xy[1::2]))))
    return out


def _records(data: bytes, encoding: str) -> list[dict[str, str | None] | None]:
    """Attribute text per record of a .dbf file (None for a deleted record)."""
    n_rec, head_len, rec_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while pos < head_len - 1 and data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00", 1)[0].decode(encoding, errors="replace")
        fields.append((name, data[pos + 16]))
        pos += 32
    out = []
    for i in range(n_rec):
        rec = data[head_len + i * rec_len:head_len + (i + 1) * rec_len]
        if not rec or rec[:1] == b"*":
            out.append(None)
            continue
        vals, at = {}, 1
        for name, width in fields:
            text = rec[at:at + width].decode(encoding, errors="replace").strip(" \x00")
            vals[name] = text if text else None
            at += width
        out.append(vals)
    return out


def _encoding(cpg: bytes | None, default: str) -> str:
    """Python codec named by a .cpg file, else ``default``."""
    name = cpg.decode("ascii", errors="ignore").strip() if cpg else ""
    if not name:
        return default
    try:
        return codecs.lookup(name).name
    except LookupError:
        return default


def _decode_tiles(default_encoding: str):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for tile, shp, dbf, cpg in pdf[["stem", "shp", "dbf", "cpg"]].itertuples(index=False, name=None):
                enc = _encoding(cpg, default_encoding)
                shapes = _shapes(bytes(shp))
                recs = _records(bytes(dbf), enc) if dbf is not None else [{}] * len(shapes)
                rows = []
                for i, (kind, pts) in enumerate(shapes):
                    attrs = recs[i] if i < len(recs) else {}
                    if attrs is None:
                        continue
                    rows.append((tile, i, kind, attrs, [{"x": x, "y": y} for x, y in pts]))
                if rows:
                    yield pd.DataFrame(rows, columns=FEATURE_SCHEMA.fieldNames())

    return decode


def read_shapefile_features(spark: SparkSession, root: str, default_encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Every feature of every tile below ``root``: tile, feature_idx, shape_type, attrs, geom."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
        .withColumn("ext", F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)))
        .filter(F.col("ext").isin("shp", "dbf", "cpg"))
        .withColumn("stem", F.regexp_replace("path", r"\.[^./]+$", ""))
    )

    def part(ext: str):
        return F.max(F.when(F.col("ext") == ext, F.col("content"))).alias(ext)

    tiles = files.groupBy("stem").agg(part("shp"), part("dbf"), part("cpg")).filter(F.col("shp").isNotNull())
    return tiles.mapInPandas(_decode_tiles(default_encoding), FEATURE_SCHEMA)


def features_to_edges(features: DataFrame, id_field: str = "id", source_field: str = "source",
                      target_field: str = "target", cost_field: str = "cost") -> DataFrame:
    """Edge table rows from network features.

    End points come from x1, y1, x2, y2 attributes where a tile has them, else
    from the first and last vertex.  Text that is not a number becomes null.
    """

    def attr(name: str, type_: str):
        return F.trim(F.col("attrs").getItem(name)).try_cast(type_)

    first = F.get(F.col("geom"), 0)
    last = F.get(F.col("geom"), F.size("geom") - 1)
    return features.select(
        attr(id_field, "bigint").alias("edge_id"),
        attr(source_field, "bigint").alias("source"),
        attr(target_field, "bigint").alias("target"),
        attr(cost_field, "double").alias("cost"),
        F.coalesce(attr("x1", "double"), first["x"]).alias("x1"),
        F.coalesce(attr("y1", "double"), first["y"]).alias("y1"),
        F.coalesce(attr("x2", "double"), last["x"]).alias("x2"),
        F.coalesce(attr("y2", "double"), last["y"]).alias("y2"),
        "geom",
    ).select(*EDGE_COLUMNS)


def read_network_tiles(spark: SparkSession, root: str, default_encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """The edge table of all shapefile tiles below ``root``."""
    return features_to_edges(read_shapefile_features(spark, root, default_encoding))
