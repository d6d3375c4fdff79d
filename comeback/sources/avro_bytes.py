"""Decode string columns from in-memory Avro files.

Spark's Avro source reads files on a file system, and `event_log` uses it for those. It cannot read
a file stored in a binary column or distinguish an intact file from a corrupt one; this module
handles both cases inside the tasks of `landed_files`. Python only handles files and blocks.
NumPy computes record offsets, vectorized across blocks, and Arrow builds the string arrays.
"""

import bz2
import json
import lzma
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

# Limit on decompressed bytes buffered for decoding, regardless of file size or number of schemas.
# Decoding uses several times this much memory.
BATCH_BYTES = 8 * 2**20

_MAGIC = b"Obj\x01"
_SYNC_BYTES = 16
_TEXTS = ("string", "bytes")
_INTEGERS = ("int", "long", "enum")
_NO_TEXT, _INTEGER = -1, -2
_FIXED_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
# Exceptions raised when decoding malformed data.
_MALFORMED = (ValueError, LookupError, TypeError, AttributeError, RecursionError)
_BAD_COMPRESSION = (OSError, zlib.error, lzma.LZMAError)
# One vectorized NumPy step costs about as much as scanning this many records sequentially.
_RECORDS_PER_STEP = 64


def _long(data: bytes, offset: int) -> tuple[int, int]:
    """Decode a zigzag varint and return it with the next offset."""
    value = 0
    for shift in range(0, 70, 7):
        byte = data[offset]
        offset += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (value >> 1) ^ -(value & 1), offset
    raise ValueError("integer is too long")


def _read_bytes(data: bytes, offset: int) -> tuple[bytes, int]:
    size, offset = _long(data, offset)
    if not 0 <= size <= len(data) - offset:
        raise ValueError("length is out of range")
    return data[offset : offset + size], offset + size


def _decompress_snappy(block: bytes) -> bytes:
    # The block starts with its uncompressed size (not zigzag-encoded) and ends with a checksum.
    size, _ = _long(block, 0)
    data = pa.decompress(
        block[:-4], (size << 1 ^ size >> 63) % 2**31, "snappy", asbytes=True
    )
    if zlib.crc32(data).to_bytes(4) != block[-4:]:
        raise ValueError("checksum is wrong")
    return data


# All codecs in the Avro specification.
_CODECS = {
    "null": bytes,
    "deflate": lambda block: zlib.decompress(block, -zlib.MAX_WBITS),
    "bzip2": bz2.decompress,
    "snappy": _decompress_snappy,
    "xz": lzma.decompress,
    "zstandard": lambda block: pa.input_stream(pa.py_buffer(block), "zstd").read(),
}


def _type_name(kind: str | list | dict) -> str:
    if isinstance(kind, list):
        return "union"
    return (kind if isinstance(kind, str) else kind["type"]).rpartition(".")[2]


def _item_types(kind: dict) -> list:
    return [kind["items"]] if kind["type"] == "array" else ["string", kind["values"]]


class _WriterSchema:
    """A parsed writer schema: its field types, and its named types keyed by unqualified name."""

    def __init__(self, text: bytes) -> None:
        record, self.named = json.loads(text), {}
        self._define(record)
        self.fields = {str(field["name"]): field["type"] for field in record["fields"]}

    def _define(self, kind) -> None:
        child_types, name = [], _type_name(kind)
        if name in ("record", "enum", "fixed"):
            self.named[_type_name(kind["name"])] = kind
            child_types = [field["type"] for field in kind.get("fields", ())]
        elif name in ("union", "array", "map"):
            child_types = kind if name == "union" else _item_types(kind)
        elif name not in (*_TEXTS, *_INTEGERS, *_FIXED_WIDTHS, *self.named):
            raise ValueError(f"unknown type {name}")
        for child_type in child_types:
            self._define(child_type)

    def options(self, field: str) -> list[str]:
        """Return the names of a field's possible types."""
        kind = self.fields[field]
        return list(map(_type_name, kind if isinstance(kind, list) else [kind]))


class AvroFile:
    """An Avro container file. `status` and `record_count` are final after `read_records`."""

    def __init__(
        self, content: bytes, parse_schema: Callable[[bytes], _WriterSchema]
    ) -> None:
        self._content = content
        self.field_names: list[str] | None = None
        self.status = "ok"
        self.record_count = 0
        self._past_damage = False
        try:
            self._read_header(parse_schema)
        except _MALFORMED:
            self.status = "unreadable"

    def _read_header(self, parse_schema: Callable[[bytes], _WriterSchema]) -> None:
        data, metadata = self._content, {}
        if not data.startswith(_MAGIC):
            raise ValueError("not an Avro container")
        count, offset = _long(data, len(_MAGIC))
        while count:
            if count < 0:
                _, offset = _long(data, offset)
            for _ in range(abs(count)):
                key, offset = _read_bytes(data, offset)
                metadata[key], offset = _read_bytes(data, offset)
            count, offset = _long(data, offset)
        self._sync, self._body = (
            data[offset : offset + _SYNC_BYTES],
            offset + _SYNC_BYTES,
        )
        if self._body > len(data):
            raise ValueError("header is cut off")
        self._codec = metadata.get(b"avro.codec", b"null").decode()
        self.schema = parse_schema(metadata[b"avro.schema"])
        self.field_names = list(self.schema.fields)

    def retyped(self, fields: Sequence[str], allowed: Sequence[str] = ()) -> list[str]:
        """Return the `fields` that can have a type other than string, bytes, null or `allowed`."""
        expected = {"null", *_TEXTS, *allowed}
        present = (name for name in self.field_names or () if name in fields)
        return [
            name
            for name in present
            if not expected.issuperset(self.schema.options(name))
        ]

    def obstacle(self, fields: Sequence[str]) -> str | None:
        """Return the reason `fields` cannot be read as strings despite a valid header, or None."""
        if self.status != "unreadable" and self._codec not in _CODECS:
            return f"the unknown codec {self._codec!r}"
        unsupported = self.retyped(fields, allowed=("int", "long"))
        return (
            f"neither text nor integers in {', '.join(unsupported)}"
            if unsupported
            else None
        )

    def blocks(self) -> Iterator[tuple[int, bytes]]:
        """Yield each block's record count and decompressed bytes, up to the first corrupt block."""
        if self.status == "unreadable" or self._codec not in _CODECS:
            return
        data, offset = self._content, self._body
        while offset < len(data):
            try:
                count, offset = _long(data, offset)
                block, offset = _read_bytes(data, offset)
                block = _CODECS[self._codec](block)
                if not (
                    0 <= count <= len(block) and data.startswith(self._sync, offset)
                ):
                    raise ValueError("block has a wrong count or marker")
            except (*_MALFORMED, *_BAD_COMPRESSION):
                self.status = "damaged"
                return
            offset += _SYNC_BYTES
            yield count, block

    def accept(self, count: int, is_valid: bool) -> bool:
        """Update status and count for the next block; return whether it precedes any corruption."""
        if not is_valid:
            self.status, self._past_damage = "damaged", True
        self.record_count += 0 if self._past_damage else count
        return not self._past_damage


def open_files(contents: pa.Array) -> list[AvroFile]:
    """Parse the header of each file in a binary column. Identical schemas share one object."""
    parse_schema = cache(_WriterSchema)
    return [AvroFile(content or b"", parse_schema) for content in contents.to_pylist()]


class _BlockCursors:
    """One cursor per block, for blocks sharing a schema. `active` indexes the cursors to advance.

    A cursor that hits malformed data is moved past the end of the buffer, where it reads only
    zeros. A block is therefore valid if and only if its cursor stops at the block's end.
    """

    def __init__(self, blocks: Sequence[bytes], schema: _WriterSchema) -> None:
        self._schema = schema
        sizes = np.array([len(block) for block in blocks])
        self.data = np.frombuffer(b"".join([*blocks, b"\0"]), np.uint8)
        self.end = sizes.cumsum()
        self.at = self.end - sizes
        self.text_size, self.integer = np.empty_like(self.at), np.zeros_like(self.at)

    def _byte(self, active: np.ndarray) -> np.ndarray:
        offsets = self.at[active]
        self.at[active] = offsets + 1
        return self.data.take(offsets, mode="clip")

    def _long(self, active: np.ndarray) -> np.ndarray:
        value = self._byte(active).astype(np.int64)
        (unfinished,) = (value > 0x7F).nonzero()
        value &= 0x7F
        for shift in range(7, 70, 7):
            if not unfinished.size:
                break
            byte = self._byte(active[unfinished]).astype(np.int64)
            value[unfinished] |= (byte & 0x7F) << shift
            unfinished = unfinished[byte > 0x7F]
        else:
            self.at[active[unfinished]] = len(self.data)
        return (value >> 1) ^ -(value & 1)

    def _below(self, limit: int, value: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Return `value` with entries outside `[0, limit)` zeroed and their cursors invalidated."""
        (out_of_range,) = (value.view(np.uint64) >= limit).nonzero()
        if out_of_range.size:
            self.at[active[out_of_range]], value[out_of_range] = len(self.data), 0
        return value

    def step(self, kind, active: np.ndarray) -> None:
        """Advance past one value and set `text_size` to its length, `_INTEGER` or `_NO_TEXT`."""
        if not active.size:
            return
        name, size = _type_name(kind), _NO_TEXT
        if name == "union":
            branch = self._below(len(kind), self._long(active), active)
            for index, branch_type in enumerate(kind):
                self.step(branch_type, active[branch == index])
            return
        if name in _TEXTS:
            size = self._below(len(self.data), self._long(active), active)
            self.at[active] += size
        elif name in _INTEGERS:
            self.integer[active], size = self._long(active), _INTEGER
        elif name in _FIXED_WIDTHS:
            self.at[active] += _FIXED_WIDTHS[name]
        elif name == "fixed":
            self.at[active] += min(abs(kind["size"]), len(self.data))
        elif name == "record":
            for field in kind["fields"]:
                self.step(field["type"], active)
        elif name in ("array", "map"):
            self._items(_item_types(kind), active)
        else:
            self.step(self._schema.named[name], active)
        self.text_size[active] = size

    def _items(self, parts: list, active: np.ndarray) -> None:
        while active.size:
            count = self._long(active)
            # A negative count is followed by a size in bytes.
            self._long(active[count < 0])
            count = self._below(len(self.data), np.abs(count), active)
            for _, item_cursors in self.turns(active, count):
                for item_type in parts:
                    self.step(item_type, item_cursors)
            active = active[count > 0]

    def turns(
        self, active: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For n = 0, 1, ..., yield n and the valid cursors whose count exceeds n."""
        for index in range(counts.max()):
            has_next = (counts > index) & (self.at[active] <= self.end[active])
            active = active[has_next]
            counts = counts[has_next]
            if not active.size:
                return
            yield index, active


def _build_string_array(
    data: np.ndarray, ends: np.ndarray, sizes: np.ndarray, integers: np.ndarray
) -> pa.Array:
    """Build a string array from ascending end offsets and sizes, formatting integers as decimal."""
    offsets = np.stack([ends - np.maximum(sizes, 0), ends], axis=1).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    values_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    values = values_and_gaps.take(
        pa.array(np.arange(0, len(offsets), 2), mask=sizes < 0)
    )
    try:
        values = values.cast(pa.string())
    except pa.ArrowInvalid:
        decoded = (
            value and value.decode(errors="replace") for value in values.to_pylist()
        )
        values = pa.array(decoded, pa.string())
    if (is_integer := sizes == _INTEGER).any():
        return values.fill_null(pa.array(integers, mask=~is_integer).cast(pa.string()))
    return values


def _split_block(
    block: bytes, count: int, schema: _WriterSchema, chunk_size: int
) -> list[tuple[int, bytes]]:
    """Split a block into chunks of `chunk_size` records, or return it whole if the scan fails."""
    field_types = [schema.options(name) for name in schema.fields]
    chunks = []
    start = 0
    pos = 0
    try:
        for _ in range((count - 1) // chunk_size):
            for kind, type_names in [
                *zip(schema.fields.values(), field_types)
            ] * chunk_size:
                branch, pos = (
                    (block[pos] >> 1, pos + 1) if isinstance(kind, list) else (0, pos)
                )
                if (name := type_names[branch]) in _FIXED_WIDTHS:
                    pos += _FIXED_WIDTHS[name]
                elif name in _TEXTS:
                    pos = (
                        pos + 1 + (block[pos] >> 1)
                        if block[pos] < 0x80
                        else sum(_long(block, pos))
                    )
                elif name in _INTEGERS:
                    _, pos = _long(block, pos)
                else:
                    return [(count, block)]
            chunks.append((chunk_size, block[start:pos]))
            start = pos
    except _MALFORMED:
        return [(count, block)]
    return [*chunks, (count - chunk_size * len(chunks), block[start:])]


def _decode_blocks(
    files: Sequence[AvroFile], blocks: list[tuple], fields: Sequence[str]
) -> Iterator:
    """Decode `(file index, count, bytes)` blocks sharing a writer schema for `read_records`."""
    file_indices, block_counts, contents = zip(*blocks)
    schema = files[file_indices[0]].schema
    # Cursors advance in lockstep, so split the few oversized blocks to avoid stragglers.
    chunk_size = max([_RECORDS_PER_STEP, *sorted(block_counts)[:-_RECORDS_PER_STEP]])
    block_chunks = [
        (
            _split_block(content, count, schema, chunk_size)
            if count > 2 * chunk_size
            else [(count, content)]
        )
        for count, content in zip(block_counts, contents)
    ]
    counts = np.array([count for chunks in block_chunks for count, _ in chunks])
    cursors = _BlockCursors(
        [content for chunks in block_chunks for _, content in chunks], schema
    )
    row_offsets = counts.cumsum() - counts
    spans = {
        name: np.empty((3, counts.sum()), int)
        for name in fields
        if name in schema.fields
    }
    try:
        for record_index, active in cursors.turns(np.arange(len(counts)), counts):
            rows = row_offsets[active] + record_index
            for name, kind in schema.fields.items():
                cursors.step(kind, active)
                if name in spans:
                    ends, sizes, integers = spans[name]
                    ends[rows], sizes[rows] = (
                        cursors.at[active],
                        cursors.text_size[active],
                    )
                    integers[rows] = cursors.integer[active]
        first_chunk_indices = np.cumsum([0, *map(len, block_chunks[:-1])])
        is_valid = np.logical_and.reduceat(
            cursors.at == cursors.end, first_chunk_indices
        )
    except _MALFORMED:
        is_valid = np.zeros(len(blocks), bool)
    accepted = [
        files[i].accept(*block)
        for i, *block in zip(file_indices, block_counts, is_valid)
    ]
    valid_rows = np.flatnonzero(np.repeat(accepted, block_counts))
    if valid_rows.size:
        columns = {
            name: _build_string_array(cursors.data, *span[:, valid_rows])
            for name, span in spans.items()
        }
        nulls = pa.nulls(valid_rows.size, pa.string())
        yield np.repeat(file_indices, block_counts)[valid_rows], [
            columns.get(name, nulls) for name in fields
        ]


def read_records(
    files: Sequence[AvroFile], fields: Sequence[str], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """Yield batches of file indices and `fields` columns, up to each file's first corrupt block."""
    pending = defaultdict(list)
    pending_bytes = defaultdict(int)
    for file_index, file in enumerate(files):
        for count, block in file.blocks():
            pending[file.schema].append((file_index, count, block))
            pending_bytes[file.schema] += len(block)
            if sum(pending_bytes.values()) >= batch_bytes:
                schema_to_flush = max(pending_bytes, key=pending_bytes.get)
                del pending_bytes[schema_to_flush]
                yield from _decode_blocks(files, pending.pop(schema_to_flush), fields)
    for blocks in pending.values():
        yield from _decode_blocks(files, blocks, fields)
