"""Split a rate document of any size into small JSON chunks with the same nesting.

Spark's JSON reader loads a whole document as one row, and published rate files can be many
gigabytes. Only the outer levels are traversed here, in bounded memory; Spark parses the chunks.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple, TextIO

CHUNK_COLUMNS = """items_before int, entries_before int, body string,
    field struct<name: string, repeat: int>, item_field struct<name: string, repeat: int>"""

_IN_NETWORK_KEY = '"in_network"'
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
# A value ending or a parse error this close to the end of the buffer may be due to truncation.
_LOOKAHEAD = 16


class Chunk(NamedTuple):
    """A fragment of a document, with its element offset in the array it belongs to.

    ``entries_before`` is set if the chunk holds only part of a single oversized item.
    ``field`` is the top-level field containing the chunk, paired with the number of earlier fields
    of the same name. ``item_field`` is the equivalent within an oversized item.
    """

    items_before: int
    entries_before: int | None
    body: str | None
    field: tuple[str, int] | None = None
    item_field: tuple[str, int] | None = None


def chunk_document(text: TextIO, chunk_size: int) -> Iterator[Chunk]:
    """Yield chunks of about ``chunk_size`` characters. Input that fits in one is yielded unchanged.

    Raises ``ValueError`` during iteration if longer input is not a single JSON object.
    """
    start = text.read(chunk_size + 1)
    if len(start) <= chunk_size:
        yield Chunk(0, None, start)
        return
    cursor = _Cursor(text, start)
    yield from _chunk_object(cursor, chunk_size, divisible_list=_IN_NETWORK_KEY)
    if cursor.peek():
        raise ValueError("text after the end of the document")


def _chunk_object(
    cursor: "_Cursor", chunk_size: int, divisible_list: str = ""
) -> Iterator[Chunk]:
    """Yield one JSON object per field, or per batch of elements for an array field."""
    name_counts = Counter()
    for _ in cursor.members("{", "}"):
        # Normalize the name, since the same name can be escaped in different ways.
        name = json.dumps(json.loads(cursor.value()))
        field = name, name_counts[name]
        name_counts[name] += 1
        cursor.expect(":")
        if cursor.peek() != "[":
            yield Chunk(0, None, f"{{{name}:{cursor.value()}}}", field)
            continue
        for chunk in _chunk_array(cursor, chunk_size, divisible=name == divisible_list):
            yield chunk._replace(body=f"{{{name}:[{chunk.body}]}}", field=field)


def _chunk_array(
    cursor: "_Cursor", chunk_size: int, divisible: bool
) -> Iterator[Chunk]:
    """Yield batches of array elements. If ``divisible``, split oversized objects as well."""
    offset, batch, batch_chars = 0, [], 0
    for _ in cursor.members("[", "]"):
        element = cursor.value(
            chunk_size if divisible and cursor.peek() == "{" else math.inf
        )
        if batch and (element is None or batch_chars >= chunk_size):
            yield Chunk(offset, None, ",".join(batch))
            offset = offset + len(batch)
            batch = []
            batch_chars = 0
        if element is None:
            yield Chunk(offset, 0, "{}")
            for chunk in _chunk_object(cursor, chunk_size):
                yield Chunk(
                    offset, chunk.items_before, chunk.body, item_field=chunk.field
                )
            offset += 1
        else:
            batch.append(element)
            batch_chars += len(element)
    yield Chunk(offset, None, ",".join(batch))


class _Cursor:
    """A sliding buffer over a text stream."""

    def __init__(self, text: TextIO, start: str):
        self._text = text
        self._buffer = start
        self._at = 0
        self._step = len(start)
        # Only a value's end offset is needed, so the hooks discard the decoded content.
        self._decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, object_hook=len
        )

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of input."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._refill():
                return self._buffer[self._at : self._at + 1]

    def expect(self, char: str) -> None:
        if self.peek() != char:
            raise ValueError(f"expected {char}")
        self._at += 1

    def members(self, opening: str, closing: str) -> Iterator[None]:
        """Iterate over an object or array, yielding before each member for the caller to read."""
        self.expect(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self._at += 1
                yield
        self.expect(closing)

    def value(self, limit: float = math.inf) -> str | None:
        """Consume the next JSON value and return its raw text.

        Return None without consuming it if it is still incomplete beyond ``limit`` characters.
        """
        self.peek()
        while True:
            try:
                end = self._decoder.raw_decode(self._buffer, self._at)[1]
            except json.JSONDecodeError as error:
                truncated = (
                    error.pos + _LOOKAHEAD > len(self._buffer)
                    or "Unterminated" in error.msg
                )
                if truncated and len(self._buffer) - self._at > limit:
                    return None
                if truncated and self._refill():
                    continue
                raise
            if end + _LOOKAHEAD <= len(self._buffer) or not self._refill():
                start, self._at = self._at, end
                return self._buffer[start:end]

    def _refill(self) -> bool:
        data = self._text.read(max(self._step, len(self._buffer) - self._at))
        if data:
            self._buffer, self._at = self._buffer[self._at :] + data, 0
        return bool(data)
