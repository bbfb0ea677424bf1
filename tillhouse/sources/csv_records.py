"""Parse a byte range of a CSV file into string columns inside Spark tasks.

Each record is exactly one line, and only a line feed terminates a line. Spark's CSV reader would
not preserve the raw data: it also splits on a lone carriage return, skips tab-only lines, limits
the number of fields and applies a single header to all files.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIELD_PATTERN = re.compile(r',(?:"((?:[^"]++|"")*+)"(?=,|\Z)|([^,]*))')
_READ_AHEAD_BYTES = 1 << 14


def read_header(file: pa.NativeFile) -> tuple[list[str], int]:
    """Return the lower-cased column names in the first non-blank line and the offset after it."""
    offset = 0
    while line := _read_to_line_end(file, offset):
        text = line.decode("utf-8" if offset else "utf-8-sig", "replace")
        offset += len(line)
        if (text := text.removesuffix("\n").removesuffix("\r")).strip(" "):
            return _split_fields(text.lower()), offset
    return [], offset


def read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> pa.Array:
    """Return non-blank lines starting in the byte range ``[start, end)``, where ``start > 0``."""
    start += len(_read_to_line_end(file, start - 1)) - 1
    content = file.read_at(end - start, start) if start < end else b""
    if content and not content.endswith(b"\n"):
        content += _read_to_line_end(file, start + len(content))
    text = content.decode(errors="replace").replace("\r\n", "\n").removesuffix("\r")
    lines = pc.split_pattern(pa.array([text], pa.string()), "\n").flatten()
    return lines.filter(pc.not_equal(pc.ascii_ltrim(lines, " "), ""))


def parse_columns(lines: pa.Array, header: Sequence[str]) -> list[pa.Array]:
    """Return one array per header column. Empty or missing fields are null; extras are dropped."""
    has_quote = pc.match_substring(lines, '"')
    quoted = [
        _split_fields(line)[: len(header)]
        for line in lines.filter(has_quote).to_numpy(False)
    ]
    unquoted = pc.split_pattern(
        lines.filter(pc.invert(has_quote)), ",", max_splits=len(header)
    )
    records = pa.concat_arrays([unquoted, pa.array(quoted, unquoted.type)])
    values, offsets = records.flatten(), records.offsets.to_numpy()
    values = pc.if_else(pc.equal(values, ""), None, values)
    return [
        values.take(
            pa.array(offsets[:-1] + column_index, mask=np.diff(offsets) <= column_index)
        )
        for column_index in range(len(header))
    ]


def _split_fields(line: str) -> list[str]:
    """Split a CSV line into fields. Fields not fully enclosed in quotes are kept verbatim."""
    return [
        quoted.replace('""', '"') or unquoted
        for quoted, unquoted in _FIELD_PATTERN.findall("," + line)
    ]


def _read_to_line_end(file: pa.NativeFile, offset: int) -> bytes:
    """Read from ``offset`` up to and including the next line feed, or to EOF."""
    line = bytearray()
    while not line.endswith(b"\n") and (
        chunk := file.read_at(_READ_AHEAD_BYTES, offset)
    ):
        line += chunk[: chunk.find(b"\n") + 1 or None]
        offset += len(chunk)
    return bytes(line)
