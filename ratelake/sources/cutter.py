"""Executor-side streaming parser that splits a gzipped JSON document into the elements of its top-level arrays.

Spark's JSON reader loads a whole document into one row, which cannot exceed 2 GB. This module instead runs the
standard library's decoder over the decompressed text, buffering one window at a time. It only finds element
boundaries; casting, validation and flattening are left to Spark.

This module is pickled by value for executors, so any package module it imports must be pickled by value too.
"""

import codecs
import gzip
import json
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, count
from typing import BinaryIO

import pyarrow as pa

from ratelake.task_files import open_file

# Decoding a window takes more than ten times its size in memory.
WINDOW_BYTES = 256 << 10
BATCH_CHARS = 1 << 20
# Per-row overhead in characters, so that batches of metadata rows or scalars are also bounded.
_ROW_CHARS = 256
SECTION_COUNTS = {"provider_references": "n_references", "in_network": "n_items"}
HEADER_KEYS = ("reporting_entity_name", "plan_name", "last_updated_on")

FILE_METADATA_TYPE = pa.struct(
    [(name, pa.string()) for name in ("defect", *HEADER_KEYS)]
    + [(name, pa.int64()) for name in ("json_bytes", *SECTION_COUNTS.values())]
    # Maps each section with the wrong JSON type (key '' for the root) to its first character, or to '' if missing.
    + [("misfits", pa.map_(pa.string(), pa.string()))]
)
SHARD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "section": pa.string(),
        "pos": pa.int64(),
        "element": pa.string(),
        "outline": FILE_METADATA_TYPE,
    }
)

_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
_WHITESPACE = re.compile(r"[ \t\r\n]*")
# A value or error this close to the end of the buffer may come from a partially read token.
_LOOKAHEAD = 16
# After this many nested containers fail to decode in one call, deeper ones are streamed without trying.
_MAX_TRIES = 32
_EMPTY_CONTAINERS = {"{": "{}", "[": "[]"}
# provider_references may be null; in_network must be an array.
_SECTION_OPENERS = {"provider_references": ("[", "n"), "in_network": ("[",)}

ElementIterator = Iterator[tuple[str, int, str]]


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _decode_json_string(string: str) -> str:
    return json.loads(string).encode(errors="replace").decode()


def _format_path_segments(
    keys: Iterable[str | int], numbered: bool = False
) -> list[str]:
    return [
        f".{key}" if isinstance(key, str) else f"[{key}]" if numbered else "[]"
        for key in keys
    ]


class _JsonStreamReader:
    """Buffered, incremental reader for a JSON byte stream."""

    def __init__(self, stream: BinaryIO, window_bytes: int):
        self.stream = stream
        self.window_bytes = window_bytes
        self.utf8 = codecs.getincrementaldecoder("utf-8")()
        # Numbers are only validated. Converting them would be slower and would limit their length.
        self.decode = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=_reject_constant
        ).raw_decode
        self.text = ""
        self.at = 0
        self.n_bytes = 0
        self.ended = False
        self.holding = False

    def _refill(self) -> None:
        chunk = self.stream.read(max(self.window_bytes, len(self.text) - self.at))
        self.n_bytes += len(chunk)
        self.ended = not chunk
        n_consumed = 0 if self.holding else self.at
        self.text, self.at = (
            self.text[n_consumed:] + self.utf8.decode(chunk, self.ended),
            self.at - n_consumed,
        )

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at EOF."""
        while True:
            self.at = _WHITESPACE.match(self.text, self.at).end()
            if self.at < len(self.text) or self.ended:
                return self.text[self.at : self.at + 1]
            self._refill()

    def expect(self, *allowed: str) -> str:
        char = self.peek()
        if char not in allowed:
            raise ValueError(f"expected one of {allowed}")
        self.at += 1
        return char

    def take(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        while True:
            safe_end = len(self.text) - _LOOKAHEAD
            try:
                end = self.decode(self.text, self.at)[1]
                if self.ended or end < safe_end:
                    start, self.at = self.at, end
                    return self.text[start:end]
            except json.JSONDecodeError as error:
                if self.ended or (
                    error.pos < safe_end
                    and not error.msg.startswith("Unterminated string")
                ):
                    raise
            except RecursionError:
                start, self.holding = self.at, True
                self.skip()
                self.holding = False
                return self.text[start : self.at]
            self._refill()

    def children(self) -> Iterator[str | int]:
        """Yield each object key or array index. The caller must consume the corresponding value before resuming."""
        closing_char = "}" if self.expect("{", "[") == "{" else "]"
        if self.peek() == closing_char:
            self.at += 1
            return
        for key in count():
            if closing_char == "}":
                if self.peek() != '"':
                    raise ValueError("expected a key")
                key = _decode_json_string(self.take())
                self.expect(":")
            yield key
            if self.expect(",", closing_char) == closing_char:
                return

    def pieces(
        self, max_tries: int = _MAX_TRIES
    ) -> Iterator[tuple[list[str | int], str]]:
        """Yield the next value as ``(key path, JSON text)`` fragments.

        A container too large for the buffer or too deep for the decoder is yielded empty, followed by its values.
        """
        keys, containers = [], []
        while True:
            first_char = self.peek()
            value_text = (
                self.take()
                if first_char not in _EMPTY_CONTAINERS
                else len(keys) < max_tries and self._take_if_at_hand()
            )
            yield keys, value_text or _EMPTY_CONTAINERS[first_char]
            if not value_text:
                containers.append(self.children())
            while containers and (key := next(containers[-1], False)) is False:
                containers.pop()
            if not containers:
                return
            keys[len(containers) - 1 :] = [key]

    def _take_if_at_hand(self) -> str | None:
        try:
            start, self.at = self.at, self.decode(self.text, self.at)[1]
        except (json.JSONDecodeError, RecursionError):
            return None
        return self.text[start : self.at]

    def skip(self) -> None:
        """Validate and skip the next value, regardless of its size or nesting depth."""
        for _ in self.pieces():
            pass


def split_sections(window: _JsonStreamReader, outline: dict) -> ElementIterator:
    """Yield the elements of ``provider_references`` and ``in_network``, recording file metadata in ``outline``."""
    first_chars = {}
    for key in window.children():
        first_char = window.peek()
        is_first = key not in first_chars
        if key in SECTION_COUNTS or key in HEADER_KEYS:
            first_chars.setdefault(key, first_char)
        if is_first and key in SECTION_COUNTS and first_char == "[":
            pos = -1
            for pos, _ in enumerate(window.children()):
                yield key, pos, window.take()
            outline[SECTION_COUNTS[key]] = pos + 1
        elif is_first and key in HEADER_KEYS and first_char == '"':
            outline[key] = _decode_json_string(window.take())
        else:
            window.skip()
    for key, allowed in _SECTION_OPENERS.items():
        if first_chars.get(key) not in allowed:
            outline.setdefault("defect", f"bad_{key}")
            outline.setdefault("misfits", []).append((key, first_chars.get(key, "")))


def scan_metadata_only(window: _JsonStreamReader, outline: dict) -> ElementIterator:
    """Populate ``outline`` with file metadata without yielding any elements."""
    for _ in split_sections(window, outline):
        pass
    return iter(())


def cut_values(window: _JsonStreamReader, outline: dict) -> ElementIterator:
    """Yield fragments covering every value under the root, including unknown fields, with JSON paths as sections."""
    for key in window.children():
        for pos, (keys, text) in enumerate(window.pieces()):
            if key in HEADER_KEYS and not keys and text.startswith('"'):
                outline.setdefault(key, _decode_json_string(text))
            yield "$" + "".join(_format_path_segments([key, *keys])), pos, text


Splitter = Callable[[_JsonStreamReader, dict], ElementIterator]


def split_document(
    compressed: BinaryIO,
    outline: dict,
    window_bytes: int = WINDOW_BYTES,
    cut: Splitter = split_sections,
) -> ElementIterator:
    """Yield ``(section, pos, element)`` and populate ``outline`` with file-level metadata.

    Corruption is recorded in ``outline["defect"]``. Storage errors propagate so that Spark retries the task.
    """
    decompressed = gzip.GzipFile(fileobj=compressed, mode="rb")
    reader = _JsonStreamReader(decompressed, window_bytes)
    try:
        try:
            if (first_char := reader.peek()) == "{":
                yield from cut(reader, outline)
            else:
                reader.skip()
                outline.update(defect="root_not_object", misfits=[("", first_char)])
            reader.expect("")
            outline["json_bytes"] = reader.n_bytes
        except ValueError:
            outline.update(
                defect="bad_gzip" if decompressed.mtime is None else "bad_json",
                misfits=None,
            )
            # Read to EOF: gzip corruption also garbles the JSON and is only detected by the trailing checksum.
            while decompressed.read(window_bytes):
                pass
    except _GZIP_ERRORS:
        outline.update(defect="bad_gzip", misfits=None)


def _open_source(source: pa.Scalar) -> BinaryIO:
    if pa.types.is_binary(source.type) or pa.types.is_large_binary(source.type):
        return pa.BufferReader(source.as_buffer())
    return open_file(source.as_py())


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=SHARD_SCHEMA)


def _iter_shard_rows(
    batches: Iterator[pa.RecordBatch], cut: Splitter
) -> Iterator[tuple]:
    for batch in batches:
        for file_id, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            metadata = {}
            with _open_source(source) as compressed:
                for section, pos, element in split_document(
                    compressed, metadata, cut=cut
                ):
                    yield file_id, section, pos, element, None
            yield file_id, None, None, None, metadata


def cut_batches(
    batches: Iterator[pa.RecordBatch], cut: Splitter = split_sections
) -> Iterator[pa.RecordBatch]:
    """Convert ``(file_id, bytes or path)`` rows into element rows and one trailing metadata row per file."""
    rows, n_chars = [], 0
    for row in _iter_shard_rows(batches, cut):
        _, section, _, element, _ = row
        rows.append(row)
        n_chars += len(element or "") + len(section or "") + _ROW_CHARS
        if n_chars >= BATCH_CHARS:
            yield _to_record_batch(rows)
            rows, n_chars = [], 0
    if rows:
        yield _to_record_batch(rows)


def split_batches(
    batches: Iterator[pa.RecordBatch], numbered: bool, max_depth: int | None
) -> Iterator[pa.RecordBatch]:
    """Flatten each ``element`` into scalars and empty container placeholders, with path segments in ``steps``."""
    for batch in batches:
        for row_index, text in enumerate(batch["element"]):
            nodes = _JsonStreamReader(
                pa.BufferReader(text.as_buffer()), WINDOW_BYTES
            ).pieces(max_tries=0)
            selected_nodes = (
                (keys, node)
                for keys, node in nodes
                if max_depth is None or len(keys) <= max_depth
            )
            for chunk in batched(
                (
                    (node, _format_path_segments(keys, numbered))
                    for keys, node in selected_nodes
                ),
                1024,
            ):
                texts, paths = zip(*chunk)
                rows = (
                    batch.drop_columns("element")
                    .take([row_index] * len(chunk))
                    .append_column("element", pa.array(texts))
                )
                yield rows.append_column(
                    "steps", pa.array(paths, pa.list_(pa.string()))
                )
