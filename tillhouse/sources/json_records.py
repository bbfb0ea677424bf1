"""Parse a JSON file incrementally into string-valued records inside Spark tasks.

Spark's JSON functions normalise numbers (``12.50`` becomes ``12.5``) and cannot merge keys that
differ only in case. Bronze must preserve the raw values, so this module uses Python's parser.
"""

import json
import re
from collections.abc import Iterator
from typing import TextIO

Record = dict[str, str | None]

_READ_CHARACTERS = 1 << 20
# Within this many characters of the buffer end, truncation may cause a partial value or an error.
_BUFFER_END_MARGIN = 16
_NON_WHITESPACE_PATTERN = re.compile(r"[^ \t\n\r]")


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def read_records(file: TextIO) -> Iterator[Record | None]:
    """Yield records from a top-level JSON object or array, skipping non-object array elements.

    A blank file yields nothing. A malformed file yields a final None, signalling that all
    records already yielded must be discarded.
    """
    try:
        yield from (
            _parse_record(item)
            for item in _iter_items(_Scanner(file))
            if isinstance(item, dict)
        )
    except (ValueError, RecursionError):
        yield None


class _Scanner:
    """A JSON scanner with a sliding buffer that grows only when a value does not fit."""

    def __init__(self, file: TextIO):
        self._file = file
        self._text = ""
        self._position = 0
        self._decoder = json.JSONDecoder(
            parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_value
        )

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or ``""`` at EOF."""
        while not (match := _NON_WHITESPACE_PATTERN.search(self._text, self._position)):
            self._position = len(self._text)
            if not self._read_more():
                return ""
        self._position = match.start()
        return match[0]

    def skip(self, character: str) -> bool:
        """Consume ``character`` if it is next, and return whether it was consumed."""
        is_next = self.peek() == character
        self._position += is_next
        return is_next

    def value(self) -> object:
        """Decode and return the next JSON value."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._position)
            except json.JSONDecodeError as error:
                maybe_truncated = self._is_near_cut(error.pos) or error.msg.startswith(
                    "Unterminated"
                )
                if not (maybe_truncated and self._read_more()):
                    raise
            else:
                if not (self._is_near_cut(end) and self._read_more()):
                    self._position = end
                    return value

    def _is_near_cut(self, position: int) -> bool:
        return position + _BUFFER_END_MARGIN >= len(self._text)

    def _read_more(self) -> bool:
        if chunk := self._file.read(
            max(_READ_CHARACTERS, len(self._text) - self._position)
        ):
            self._text, self._position = self._text[self._position :] + chunk, 0
        return bool(chunk)


def _iter_items(scanner: _Scanner) -> Iterator[object]:
    if scanner.peek() == "{":
        yield scanner.value()
    elif scanner.skip("[") and not scanner.skip("]"):
        yield scanner.value()
        while scanner.skip(","):
            yield scanner.value()
        if not scanner.skip("]"):
            _reject_value(scanner.peek())
    if scanner.peek():
        _reject_value(scanner.peek())


def _reject_value(found: object) -> None:
    raise ValueError(f"{found!r} has no place in a feed file.")


def _parse_record(raw_record: dict) -> Record:
    record = {}
    for key, value in raw_record.items():
        name = _sanitize_surrogates(key).lower()
        if record.get(name) is None:
            text = (
                value
                if value is None or isinstance(value, str)
                else _to_json_text(value)
            )
            record[name] = text and _sanitize_surrogates(text)
    return record


def _to_json_text(value: object) -> str:
    if isinstance(value, dict):
        members = (
            f"{_to_json_text(key)}:{_to_json_text(child)}"
            for key, child in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")
