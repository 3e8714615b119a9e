"""Field-level Shapefile and TopoJSON test helpers, implemented independently of the library."""

import json
import struct
from itertools import accumulate, pairwise
from pathlib import Path

from tests.support.brute_force import box


def encode_shp_and_shx(records):
    """Return the .shp and .shx bytes for records that are each a list of rings or None."""
    body, index = b"", b""
    for record_number, rings in enumerate(records, 1):
        content = struct.pack("<i", 0)
        if rings:
            points = [point for ring in rings for point in ring]
            content = struct.pack("<i4dii", 5, *box(points), len(rings), len(points))
            for start in accumulate(map(len, rings[:-1]), initial=0):
                content += struct.pack("<i", start)
            content += b"".join(struct.pack("<dd", *point) for point in points)
        index += struct.pack(">ii", 50 + len(body) // 2, len(content) // 2)
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    all_points = [point for rings in records for ring in rings or () for point in ring]
    header_tail = struct.pack(
        "<ii8d", 1000, 5, *box(all_points or [(0, 0)]), 0, 0, 0, 0
    )
    return [
        struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(payload) // 2)
        + header_tail
        + payload
        for payload in (body, index)
    ]


def dbf(fields, rows, encoding="utf-8", deleted=()):
    """Encode rows of strings as a .dbf file. Each field is (name, type, width[, decimals])."""
    widths = [field[2] for field in fields]
    data = struct.pack(
        "<4BIHH", 3, 99, 1, 1, len(rows), 33 + 32 * len(fields), 1 + sum(widths)
    )
    data += bytes(20)
    for name, field_type, *sizes in fields:
        data += name.encode().ljust(11, b"\0") + field_type.encode().ljust(5, b"\0")
        data += bytes(sizes).ljust(16, b"\0")
    data += b"\r"
    for row_index, row in enumerate(rows):
        data += b"*" if row_index in deleted else b" "
        for (_, field_type, width, *_), value in zip(fields, row, strict=True):
            data += (bytes.ljust if field_type == "C" else bytes.rjust)(
                value.encode(encoding), width
            )
    return data + b"\x1a"


def parse_shp(data):
    """Return each record's rings, or None if the header is truncated or has the wrong file length."""
    if len(data) < 100 or 2 * struct.unpack_from(">i", data, 24)[0] != len(data):
        return None
    records, offset = [], 100
    while offset < len(data):
        content = data[
            offset + 8 : offset + 8 + 2 * struct.unpack_from(">i", data, offset + 4)[0]
        ]
        offset += 8 + len(content)
        n_rings, n_points = (
            struct.unpack_from("<ii", content, 36) if content[0] else (0, 0)
        )
        starts = [
            start
            for (start,) in struct.iter_unpack("<i", content[44 : 44 + 4 * n_rings])
        ]
        points = tuple(struct.iter_unpack("<dd", content[44 + 4 * n_rings :]))
        records.append([points[i:j] for i, j in pairwise([*starts, n_points])])
    return records


def parse_dbf(data, encoding="utf-8"):
    """Return the fields as (name, type, width) and the rows as dicts, with None for deleted rows."""
    n_rows, header_size, row_size = struct.unpack_from("<IHH", data, 4)
    descriptors = (
        data[offset : offset + 32] for offset in range(32, header_size - 1, 32)
    )
    fields = [
        (desc[:11].rstrip(b"\0").decode(), chr(desc[11]), desc[16])
        for desc in descriptors
    ]
    rows = []
    for offset in range(header_size, header_size + n_rows * row_size, row_size):
        spans = pairwise(
            accumulate((width for *_, width in fields), initial=offset + 1)
        )
        values = (data[start:stop].decode(encoding).strip() for start, stop in spans)
        row = {name: value or None for (name, *_), value in zip(fields, values)}
        rows.append(None if data[offset] == ord("*") else row)
    return fields, rows


def read_shapefile(stem):
    """Return (attributes, rings) per record after validating lengths, offsets and bounding boxes."""
    shp, shx, dbf_data = (
        Path(f"{stem}.{ext}").read_bytes() for ext in ("shp", "shx", "dbf")
    )
    records = parse_shp(shp)
    assert [shp, shx] == encode_shp_and_shx(
        records
    ), f"{stem} is not laid out as the format demands"
    assert dbf_data.endswith(b"\x1a")
    rows = parse_dbf(dbf_data, Path(f"{stem}.cpg").read_text())[1]
    return list(zip(rows, records, strict=True))


class WebMap:
    """A decoded TopoJSON document with one object."""

    def __init__(self, path):
        document = json.loads(Path(path).read_text(encoding="utf-8"))
        assert document["type"] == "Topology"
        ((self.name, collection),) = document["objects"].items()
        self.transform = document.get("transform")
        self.arcs = list(map(self._decode, document["arcs"]))
        self.properties = [
            feature["properties"] for feature in collection["geometries"]
        ]
        self.shapes = list(map(self._shape, collection["geometries"]))

    def snap(self, point):
        """Snap a point to the nearest point on the quantization grid."""
        axes = zip(point, self.transform["translate"], self.transform["scale"])
        return tuple(
            origin + scale * round((coord - origin) / scale)
            for coord, origin, scale in axes
        )

    def _decode(self, encoded_arc):
        axes = zip(
            zip(*encoded_arc), self.transform["translate"], self.transform["scale"]
        )
        coords = [
            [origin + scale * pos for pos in accumulate(deltas)]
            for deltas, origin, scale in axes
        ]
        return list(zip(*coords))

    def _shape(self, feature):
        if feature["type"] is None:
            return None
        polygons = {"Polygon": [feature["arcs"]], "MultiPolygon": feature["arcs"]}[
            feature["type"]
        ]
        return [
            [self._ring(arc_indexes) for arc_indexes in polygon] for polygon in polygons
        ]

    def _ring(self, arc_indexes):
        arcs = [self.arcs[i] if i >= 0 else self.arcs[~i][::-1] for i in arc_indexes]
        assert all(
            a[-1] == b[0] for a, b in pairwise(arcs + arcs[:1])
        ), "a ring does not close"
        return arcs[0][:1] + [point for arc in arcs for point in arc[1:]]


def read_files_recursively(folder, pattern="*"):
    """Return the bytes of each matching file, keyed by relative path, skipping `_index` paths."""
    files = (
        p
        for p in Path(folder).rglob(pattern)
        if p.is_file() and "_index" not in p.parts
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
