"""Batched byte-level BPE encoding that produces the same token IDs as the `tokenizers` library.

Byte-level BPE splits text into pre-tokens (roughly words) and encodes each independently. Most
pre-tokens repeat, so pre-tokenization is vectorized over a window of texts and the library is only
called for pre-tokens missing from the worker's cache.
"""

import json
import os
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from comeback.llm import arrays
from comeback.llm.frames import WorkerSingleton

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token IDs are serialized as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

# Maximum entries in each of a worker's two cache generations. Long pre-tokens are not cached.
MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_LENGTH = 48

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that are split into separate pre-tokens.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class PreTokens(NamedTuple):
    """A window's dictionary-encoded pre-tokens: each text's `codes` index into `distinct`."""

    distinct: pa.Array
    codes: arrays.Ragged


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character, remapping space and non-printables above 255."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


class Encoder:
    """A byte-level BPE encoder with a per-worker pre-token cache."""

    def __init__(self, tokenizer_json: str, cache_entries: int = MAX_CACHE_ENTRIES):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._alphabet = _build_byte_alphabet()
        self._kinds: dict[bytes, int] = {}
        self._ascii_kinds = bytes(
            self._kind(bytes([byte])) for byte in range(128)
        ) + bytes(128)
        added_tokens = tokenizer.get_added_tokens_decoder().items()
        self._added = {
            token.content.encode(): pack("<I", token_id)
            for token_id, token in added_tokens
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._find_added = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"\A(?!)"
        )
        self._cache_entries = cache_entries
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _kind(self, character: bytes) -> int:
        """Classify a character via the library, whose Unicode version may differ from Python's."""
        if character not in self._kinds:
            matches = [
                len(self._split(prefix + character.decode())) == 1 for prefix in "a1!"
            ]
            self._kinds[character] = matches.index(True) if any(matches) else _SPACE
        return self._kinds[character]

    def _byte_kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        values = np.frombuffer(data, np.uint8)
        byte_classes = np.frombuffer(data.translate(self._ascii_kinds), np.uint8).copy()
        lead_offsets = np.flatnonzero(values >= 0xC0)
        widths = 2 + (values[lead_offsets] >= 0xE0) + (values[lead_offsets] >= 0xF0)
        chars, inverse = np.unique(
            arrays.load_uint64_prefixes(data, lead_offsets, widths), return_inverse=True
        )
        char_classes = np.array(
            [self._kind(char) for char in chars.view("S8").tolist()], np.uint8
        )
        for i in range(4):
            byte_classes[lead_offsets[widths > i] + i] = char_classes[
                inverse[widths > i]
            ]
        return byte_classes

    def _starts(self, data: bytes, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions. Pre-tokens never cross a boundary."""
        values = np.frombuffer(data, np.uint8)
        byte_classes = self._byte_kinds(data)
        is_start = is_boundary.copy()
        is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

        # Split off the last character of a whitespace run that precedes other text. If it is a
        # space, it becomes the prefix of the next pre-token.
        ends_run = (byte_classes[:-1] == _SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
        is_prefix_space = ends_run & (values[:-1] == 0x20)
        is_start[:-2] |= is_prefix_space
        is_start[1:-1] &= ~is_prefix_space
        standalone_offsets = np.flatnonzero(ends_run & ~is_prefix_space)
        while (is_continuation := values[standalone_offsets] & 0xC0 == 0x80).any():
            standalone_offsets -= is_continuation
        is_start[standalone_offsets] = True

        spans = [match.span() for match in _CONTRACTION.finditer(data)]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        is_contraction = (
            is_start[starts] & ~is_boundary[starts + 1] & ~is_boundary[ends - 1]
        )
        is_start[starts[is_contraction] + 1] = False
        is_start[ends[is_contraction]] = True
        return is_start

    def pre_tokens(self, window: arrays.ByteWindow) -> PreTokens:
        """Pre-tokenize a window. Each added token, such as a special token, is one pre-token."""
        added_spans = []
        if self._find_added.search(window.data):
            for start, end in pairwise(window.offsets.tolist()):
                added_spans += [
                    m.span() for m in self._find_added.finditer(window.data, start, end)
                ]
        is_boundary = np.zeros(len(window.data) + 1, bool)
        is_boundary[window.offsets] = is_boundary[np.array(added_spans, np.int64)] = (
            True
        )
        is_start = self._starts(window.data, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False

        offsets = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(window.data)]
        pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = pre_tokens.dictionary_encode()
        codes = arrays.Ragged(
            encoded.indices.to_numpy(), np.searchsorted(offsets, window.offsets)
        )
        return PreTokens(encoded.dictionary, codes)

    def _encode_missed(self, pre_token: bytes) -> bytes:
        ids = self._older.pop(pre_token, None) or self._added.get(pre_token)
        if ids is None:
            tokens = self._merge(pre_token.decode("latin-1").translate(self._alphabet))
            ids = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            if len(self._recent) >= self._cache_entries:
                self._older, self._recent = self._recent, {}
            self._recent[pre_token] = ids
        return ids

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> Sequence[bytes]:
        """Return the packed token IDs for each pre-token."""
        get_cached = self._recent.get
        encode = self._encode_missed
        return [
            get_cached(key) or encode(key)
            for key in pre_tokens.to_numpy(zero_copy_only=False)
        ]

    def encode(self, texts: pa.Array) -> list[bytearray]:
        """Return the packed token IDs for each full text, without adding BOS or EOS tokens."""
        encoded = [bytearray() for _ in range(len(texts))]
        for window in arrays.iter_byte_windows(texts):
            distinct, codes = self.pre_tokens(window)
            ids_by_code = pa.array(self.encode_pre_tokens(distinct), pa.large_binary())
            ids, offsets = arrays.get_column_bytes(ids_by_code.take(codes.values))
            chunks = arrays.Ragged(ids, offsets[codes.offsets]).lists()
            for buffer, chunk in zip(encoded[window.rows], chunks, strict=True):
                buffer += chunk.data
        return encoded


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> WorkerSingleton[Encoder]:
    """Broadcast a tokenizer loaded from a local file, so workers do not need a copy of the file.

    Defaults to `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or model.get("dropout")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return WorkerSingleton(spark, Encoder, tokenizer_json)
