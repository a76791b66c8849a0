"""Shapefile tiles built byte by byte from the published layout, with made-up roads."""

import os
import struct
import tempfile

from roadspeed.sources.shapefile import read_network_tiles, read_shapefile_features


def polyline_z(parts):
    """One PolyLineZ record body (type 13) with zero z and m values."""
    pts = [p for part in parts for p in part]
    starts, n = [], 0
    for part in parts:
        starts.append(n)
        n += len(part)
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    body = struct.pack("<i4dii", 13, min(xs), min(ys), max(xs), max(ys), len(parts), len(pts))
    body += struct.pack(f"<{len(parts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts)
    body += struct.pack("<2d", 0, 0) + struct.pack(f"<{len(pts)}d", *[0.0] * len(pts))
    body += struct.pack("<2d", 0, 0) + struct.pack(f"<{len(pts)}d", *[0.0] * len(pts))
    return body


def shp(bodies):
    recs = b"".join(struct.pack(">ii", i + 1, len(b) // 2) + b for i, b in enumerate(bodies))
    head = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(recs) // 2) + struct.pack("<2i8d", 1000, 13, *[0.0] * 8)
    return head + recs


def dbf(fields, rows, encoding, deleted=()):
    head_len, rec_len = 32 + 32 * len(fields) + 1, 1 + sum(w for _, w in fields)
    out = struct.pack("<BBBBIHH20x", 3, 119, 1, 1, len(rows), head_len, rec_len)
    out += b"".join(n.encode().ljust(11, b"\0") + b"C" + b"\0" * 4 + bytes([w, 0]) + b"\0" * 14 for n, w in fields)
    out += b"\r"
    for i, row in enumerate(rows):
        out += (b"*" if i in deleted else b" ") + b"".join(v.encode(encoding).ljust(w) for v, (_, w) in zip(row, fields))
    return out + b"\x1a"


def put(folder, stem, files):
    os.makedirs(folder, exist_ok=True)
    for ext, data in files.items():
        with open(os.path.join(folder, f"{stem}.{ext}"), "wb") as f:
            f.write(data)


def test_tiles_with_encodings_parts_and_deleted_records(spark):
    root = tempfile.mkdtemp(prefix="tiles-")
    fields = [("id", 6), ("source", 6), ("target", 6), ("cost", 12), ("name", 16)]
    put(f"{root}/a", "roads", {
        "shp": shp([polyline_z([[(0, 0), (3, 4)]]), polyline_z([[(1, 1), (2, 2)], [(2, 2), (5, 6)]])]),
        "dbf": dbf(fields, [["1", "10", "11", "5.0", "深南大道"], ["2", "11", "12", "x", "滨河路"]], "utf-8"),
        "cpg": b"UTF-8\n",
    })
    put(f"{root}/b", "roads", {
        "shp": shp([polyline_z([[(9, 9), (9, 10)]]), polyline_z([[(7, 7), (8, 8)]])]),
        "dbf": dbf(fields, [["3", "", "13", "1.5", "Café"], ["4", "1", "2", "1", "gone"]], "iso-8859-1", deleted={1}),
        "cpg": b"ISO-8859-1",
        "prj": b"made-up projection text",
    })
    feats = {(r.attrs["id"]): r for r in read_shapefile_features(spark, root).collect()}
    assert set(feats) == {"1", "2", "3"}
    assert feats["1"].attrs["name"] == "深南大道"
    assert feats["3"].attrs["name"] == "Café"
    assert feats["2"].shape_type == 13
    assert [(p.x, p.y) for p in feats["2"].geom] == [(1, 1), (2, 2), (2, 2), (5, 6)]
    edges = {r.edge_id: r for r in read_network_tiles(spark, root).collect()}
    assert (edges[1].source, edges[1].target, edges[1].cost) == (10, 11, 5.0)
    assert (edges[1].x1, edges[1].y1, edges[1].x2, edges[1].y2) == (0, 0, 3, 4)
    assert edges[2].cost is None              # text that is not a number
    assert edges[3].source is None            # empty field
