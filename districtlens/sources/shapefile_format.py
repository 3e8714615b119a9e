"""Encode and decode polygon shapefiles per the ESRI Shapefile Technical Description (1998)."""

import codecs
import re
import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from districtlens.kernels.arrays import Polygons, counts_to_offsets
from districtlens.kernels.rings import nest_rings

HEADER_BYTES = 100
RECORD_HEADER_BYTES = 8
MAX_FILE_BYTES = 2**31 - 1
MAX_FIELD_BYTES = 254

NULL_SHAPE_TYPE = 0
POLYGON_TYPE = 5
# PolygonZ and PolygonM records start with the Polygon layout; trailing Z and M data is ignored.
POLYGON_TYPES = (POLYGON_TYPE, 15, 25)

DBF_DELETED_FLAG = b"*"
DBF_HEADER_TERMINATOR = b"\r"
DBF_EOF_MARKER = b"\x1a"

# Shape type, bounding box, number of rings and number of points.
_POLYGON_HEADER_FORMAT = "<i4d2i"
# Version, date, number of records, header length and record length; then one descriptor per field.
_DBF_HEADER_FORMAT = "<4BIHH20x"
_DBF_FIELD_FORMAT = "<11sc4xBB14x"
_DBF_ENTRY_BYTES = 32

_SCAN_BUFFER_BYTES = 1024 * 1024

DEFAULT_ENCODING = "iso8859-1"

FIELDS_TYPE = "array<struct<name:string, type:string, width:int, decimals:int>>"


class Field(NamedTuple):
    """A .dbf field descriptor."""

    name: str
    type: str
    width: int
    decimals: int = 0


class DbfLayout(NamedTuple):
    """The record layout of a .dbf file. n_records counts only the records actually present."""

    n_records: int
    header_bytes: int
    record_bytes: int
    fields: list[Field]


def read_record_offsets(
    shp: pa.NativeFile, shx: pa.NativeFile | None
) -> np.ndarray | None:
    """Return each .shp record's offset plus the end offset, or None if lengths are inconsistent.

    The .shx index is used only if it matches the file exactly. Otherwise the records are scanned
    sequentially.
    """
    size = shp.size()
    if size < HEADER_BYTES or 2 * int.from_bytes(shp.read_at(4, 24)) != size:
        return None
    if (
        shx is not None
        and shx.size() > HEADER_BYTES
        and (shx.size() - HEADER_BYTES) % 8 == 0
    ):
        words = np.frombuffer(
            shx.read_at(shx.size() - HEADER_BYTES, HEADER_BYTES), ">u4"
        )
        starts, content_lengths = 2 * words.reshape(-1, 2).T.astype(np.int64)
        offsets = HEADER_BYTES + counts_to_offsets(
            RECORD_HEADER_BYTES + content_lengths
        )
        if np.array_equal(offsets, np.append(starts, size)):
            return offsets
    scanned_offsets = [HEADER_BYTES]
    buffer = b""
    buffer_start = 0
    while (start := scanned_offsets[-1]) + RECORD_HEADER_BYTES <= size:
        if start + RECORD_HEADER_BYTES > buffer_start + len(buffer):
            buffer = shp.read_at(min(_SCAN_BUFFER_BYTES, size - start), start)
            buffer_start = start
        (words,) = struct.unpack_from(">I", buffer, start - buffer_start + 4)
        scanned_offsets.append(start + RECORD_HEADER_BYTES + 2 * words)
    return np.array(scanned_offsets) if scanned_offsets[-1] == size else None


def parse_cpg_encoding(cpg: str | None) -> str | None:
    """Return the codec named in a .cpg file, accepting common aliases, or None if unknown."""
    name = (cpg or "").strip("\ufeff \t\r\n\0").upper()
    if iso_match := re.fullmatch(r"(?:ISO)?[ _-]?8859[ _-]?([0-9]+)", name):
        name = f"iso8859-{iso_match[1]}"
    elif code_page_match := re.fullmatch(
        r"(?:ANSI|OEM|CP|WINDOWS)?[ _-]?([0-9]+)", name
    ):
        name = f"cp{code_page_match[1]}"
    try:
        b"a".decode(name or DEFAULT_ENCODING, "replace")
    except (LookupError, ValueError):
        return None
    return codecs.lookup(name or DEFAULT_ENCODING).name


def is_polygon_shapefile(shp: pa.NativeFile) -> bool:
    """Return whether the .shp header declares a polygon or null shape type."""
    return int.from_bytes(shp.read_at(4, 32), "little") in (
        NULL_SHAPE_TYPE,
        *POLYGON_TYPES,
    )


def read_dbf_layout(dbf: pa.NativeFile) -> DbfLayout:
    """Read the header of a .dbf file."""
    if dbf.size() < _DBF_ENTRY_BYTES:
        return DbfLayout(0, dbf.size(), 1, [])
    fixed_header = dbf.read_at(_DBF_ENTRY_BYTES, 0)
    *_, declared_count, header_bytes, record_bytes = struct.unpack(
        _DBF_HEADER_FORMAT, fixed_header
    )
    header, fields = dbf.read_at(header_bytes, 0), []
    for start in range(
        _DBF_ENTRY_BYTES, len(header) - _DBF_ENTRY_BYTES + 1, _DBF_ENTRY_BYTES
    ):
        if header.startswith(DBF_HEADER_TERMINATOR, start):
            break
        name, field_type, *sizes = struct.unpack_from(_DBF_FIELD_FORMAT, header, start)
        fields.append(
            Field(
                name.split(b"\0")[0].decode("latin-1"),
                field_type.decode("latin-1"),
                *sizes,
            )
        )
    record_bytes = max(record_bytes, 1)
    actual_count = max(dbf.size() - header_bytes, 0) // record_bytes
    return DbfLayout(
        min(declared_count, actual_count), header_bytes, record_bytes, fields
    )


def count_deleted(dbf: pa.NativeFile, layout: DbfLayout, block_bytes: int) -> int:
    """Count the .dbf records flagged as deleted."""
    record_bytes = layout.record_bytes
    batch_size = block_bytes // layout.record_bytes + 1
    n_deleted = 0
    for batch_start in range(0, layout.n_records, batch_size):
        n_bytes = min(batch_size, layout.n_records - batch_start) * record_bytes
        n_deleted += dbf.read_at(
            n_bytes, layout.header_bytes + batch_start * record_bytes
        )[::record_bytes].count(DBF_DELETED_FLAG)
    return n_deleted


def decode_shapes(records: bytes) -> Iterator[tuple[int, Polygons]]:
    """Yield (content length, polygons) for each record in a buffer of consecutive .shp records."""
    offset = 0
    while offset < len(records):
        content_bytes = 2 * int.from_bytes(records[offset + 4 : offset + 8])
        offset += RECORD_HEADER_BYTES + content_bytes
        yield content_bytes, nest_rings(
            _decode_rings(records[offset - content_bytes : offset])
        )


def decode_rows(
    records: bytes, record_bytes: int, fields: Sequence[Field], encoding: str
) -> Iterator[dict[str, str | None] | None]:
    """Yield each .dbf record in a buffer as a dict of unpadded values, or None if it is deleted."""
    field_offsets = (1 + counts_to_offsets([field.width for field in fields])).tolist()
    for start in range(0, len(records), record_bytes):
        record = records[start : start + record_bytes]
        row = {}
        for field, field_start, field_end in zip(
            fields, field_offsets, field_offsets[1:]
        ):
            text = (
                record[field_start:field_end].decode(encoding, "replace").rstrip(" \0")
            )
            row.setdefault(
                field.name, (text if field.type == "C" else text.lstrip()) or None
            )
        yield None if record.startswith(DBF_DELETED_FLAG) else row


def encode_shape(polygons: Polygons) -> bytes:
    """Encode .shp record content. Shells must already be clockwise and holes counterclockwise."""
    rings = [ring for polygon in polygons for ring in polygon]
    if not rings:
        return struct.pack("<i", NULL_SHAPE_TYPE)
    points = np.concatenate(rings).astype("<f8")
    bbox = (*points.min(axis=0), *points.max(axis=0))
    ring_offsets = counts_to_offsets([len(ring) for ring in rings])[:-1].astype("<i4")
    header = struct.pack(
        _POLYGON_HEADER_FORMAT, POLYGON_TYPE, *bbox, len(rings), len(points)
    )
    return header + ring_offsets.tobytes() + points.tobytes()


def encode_header(file_bytes: int, bbox: Sequence[float]) -> bytes:
    """Encode the header of a .shp or .shx file."""
    return struct.pack(">i20xi", 9994, file_bytes // 2) + struct.pack(
        "<2i4d32x", 1000, POLYGON_TYPE, *bbox
    )


def encode_dbf_header(n_records: int, fields: Sequence[Field]) -> bytes:
    """Encode the header of a .dbf file. The date is fixed to keep the output deterministic."""
    field_descriptors = b"".join(
        struct.pack(
            _DBF_FIELD_FORMAT,
            name.encode("latin-1"),
            field_type.encode(),
            width,
            decimals,
        )
        for name, field_type, width, decimals in fields
    )
    header_bytes = (
        _DBF_ENTRY_BYTES + len(field_descriptors) + len(DBF_HEADER_TERMINATOR)
    )
    record_bytes = 1 + sum(field.width for field in fields)
    fixed_header = struct.pack(
        _DBF_HEADER_FORMAT, 3, 70, 1, 1, n_records, header_bytes, record_bytes
    )
    return fixed_header + field_descriptors + DBF_HEADER_TERMINATOR


def _decode_rings(content: bytes) -> list[np.ndarray]:
    if int.from_bytes(content[:4], "little") == NULL_SHAPE_TYPE:
        return []
    *_, n_rings, n_points = struct.unpack_from(_POLYGON_HEADER_FORMAT, content)
    offset = struct.calcsize(_POLYGON_HEADER_FORMAT)
    ring_offsets = np.frombuffer(content, "<i4", n_rings, offset)
    points = np.frombuffer(content, "<f8", 2 * n_points, offset + ring_offsets.nbytes)
    return [
        ring for ring in np.split(points.reshape(-1, 2), ring_offsets[1:]) if len(ring)
    ]
