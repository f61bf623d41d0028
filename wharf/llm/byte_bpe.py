"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

Every match of the split pattern is encoded on its own by the tokenizer
library, without special tokens.  Texts are first cut at places that no match
crosses (``llm.pieces``), so long texts never reach the library as one string
and pieces that repeat are encoded once per task.  Decoding joins the raw bytes
of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from wharf.llm.common import table, tokenizer_file
from wharf.llm.pieces import Remembered, cut, totals

#: How texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the split pattern has it: Python's \s without four controls.
_LEADING_SPACE = re.compile(r"[^\S\x1c-\x1f]*")
# Longer runs of white space go to the merge step directly, as the library's
# pattern matcher has a limited stack.
_LONG_RUN = 10_000


class ByteBpe:
    """Encoder and decoder over the lines of one rank file."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, rank_lines.splitlines()))}
        self._codec = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = Remembered(self._encode_piece)
        self._lengths = Remembered(self._count_piece)

    def _encode_piece(self, piece: str) -> np.ndarray:
        space = _LEADING_SPACE.match(piece).end()
        if space <= _LONG_RUN:
            return np.array(self._codec.encode_ordinary(piece), "<u4")
        # White space before a word is one match up to its last character; at
        # the end of the text it is one match.
        end = space if space == len(piece) else space - 1
        run = np.array(self._codec._core_bpe.encode_single_piece(piece[:end].encode()), "<u4")
        return np.concatenate([run, self._encode_piece(piece[end:])]) if end < len(piece) else run

    def _count_piece(self, piece: str) -> int:
        if piece.isascii() and piece[piece[0] == " " :].isalpha():
            # One match of the split pattern, so it needs no splitting.
            return len(self._codec._core_bpe.encode_single_piece(piece.encode()))
        return len(self._codec.encode_ordinary(piece) if len(piece) <= _LONG_RUN else self._encode_piece(piece))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts back to back, and each text's range in them."""
        which, distinct, bounds = cut(texts)
        if not distinct:
            return np.empty(0, "<u4"), bounds
        coded = self._pieces.values_of(distinct)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        begins = np.cumsum(sizes) - sizes
        piece_sizes = sizes[which]
        ends = np.concatenate([[0], np.cumsum(piece_sizes)])
        source = np.repeat(begins[which] - ends[:-1], piece_sizes)
        source += np.arange(len(source))
        return np.concatenate(coded)[source], ends[bounds]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text, without building the ids."""
        return totals(texts, self._lengths)

    def decode(self, ids: np.ndarray) -> bytes:
        """The raw bytes that the ids stand for.  They are not turned into a
        string, as a sequence of ids may end inside a character."""
        return self._codec.decode_bytes(ids.tolist())


def read_file(path: str) -> bytes:
    """A vocabulary file's content, read on Spark's driver."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to.

    Returns one row per input row: the id column, ``ids array<int>`` and
    ``decoded binary``.  Null texts count as empty and give no ids; repeated
    rows are encoded each; other columns are left out, so their names never
    clash.  The rank file is read once and sent to the tasks (a vocabulary, a
    few MB at most).
    """

    def made(codec: ByteBpe, texts: pa.Array) -> list[pa.Array]:
        ids, bounds = codec.encode(texts)
        decoded = [codec.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
        return [lists, pa.array(decoded, pa.binary())]

    return _encoded(docs, ranks_path, id_column, text_column, "ids array<int>, decoded binary", made)


def encoding_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Like ``encode``, with digests in place of the ids and bytes: the id
    column, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``."""

    def made(codec: ByteBpe, texts: pa.Array) -> list[pa.Array]:
        ids, bounds = codec.encode(texts)
        each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        coded = [hashlib.sha256(i.tobytes()).hexdigest() for i in each]
        decoded = [hashlib.sha256(codec.decode(i)).hexdigest() for i in each]
        return [pa.array(np.diff(bounds), pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]

    return _encoded(docs, ranks_path, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string", made)


def token_lengths(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``n_tokens``, the number of ids of every whole text."""

    def made(codec: ByteBpe, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(codec.lengths(texts), pa.int64())]

    return _encoded(docs, ranks_path, id_column, text_column, "n_tokens long", made)


def _encoded(docs: DataFrame, ranks_path: str, id_column: str, text_column: str, columns: str, made) -> DataFrame:
    rows = docs.select(docs[id_column], docs[text_column])
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(ranks.value)
        for whole in incoming:
            for batch in by_size(whole):
                arrays = made(codec, batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[id_column, *columns_of(columns)])

    return rows.mapInArrow(batches, f"`{id_column}` {dict(rows.dtypes)[id_column]}, {columns}")


def columns_of(ddl: str) -> list[str]:
    """Column names of a flat DDL string."""
    return [part.split()[0] for part in ddl.split(", ")]


def by_size(batch: pa.RecordBatch, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts (column 1) hold about ``most_bytes``, so
    that a few very long texts do not fill a task's memory together.  What the
    slices needed goes back to the system at the end, not to the idle worker."""
    sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        floor = sizes[begin - 1] if begin else 0
        end = max(int(np.searchsorted(sizes, floor + most_bytes, side="right")), begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end
    pa.default_memory_pool().release_unused()


def document_encoding_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level ranks, decode the ids
    again, and return the digests of both."""
    return encoding_digests(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
