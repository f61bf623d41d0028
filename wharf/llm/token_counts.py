"""Count the tokens of whole texts without building their token lists.

Most words of a text are in the vocabulary as they stand.  Before any text is
read, every vocabulary string is encoded alone; those that come back as exactly
one token form a proven list, and a piece of text on that list counts as one.
Only the other pieces go through the tokenizer's merges, once for each distinct
piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wharf.llm.byte_bpe import by_size, read_file
from wharf.llm.common import table, tokenizer_file
from wharf.llm.pieces import Remembered, totals


def load(file: bytes) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding."""
    tokenizer = Tokenizer.from_str(file.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    words = [w.removesuffix(suffix) for w in tokenizer.get_vocab() if w.endswith(suffix)]
    words = [w for w in words if w.isascii() and w]
    coded = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, c in zip(words, coded) if len(c) == 1)


class TokenCounter:
    """Counts tokens of text batches as ``tokenizer`` would give them."""

    def __init__(self, tokenizer: Tokenizer, singles: frozenset[str]):
        self._tokenizer, self._singles = tokenizer, singles
        self._counts = Remembered(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        if piece.lstrip(" \n") in self._singles:
            return 1
        return len(self._tokenizer.encode(piece, add_special_tokens=False))

    def count(self, texts: pa.Array) -> np.ndarray:
        return totals(texts, self._counts)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token count of every whole text: the id column, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    No begin or end tokens are added; the strings of special tokens inside a
    text count as the tokenizer treats them by default.  Null texts count as
    empty, with 0 bytes and tokens; repeated rows are counted each; other
    columns are left out.  The tokenizer must split words at white space and
    between letters and punctuation, as word and byte-level BPE files do.
    """
    file = read_file(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((file, single_tokens(load(file))))

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, singles = shared.value
        counter = TokenCounter(load(content), singles)
        for whole in incoming:
            for batch in by_size(whole):
                n_bytes = pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64())
                n_tokens = pa.array(counter.count(batch.column(1)), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], names=[id_column, "n_bytes", "n_tokens"])

    rows = docs.select(docs[id_column], docs[text_column])
    kind = dict(rows.dtypes)[id_column]
    counted = rows.mapInArrow(batches, f"`{id_column}` {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document by the 49k word vocabulary."""
    return count_tokens(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
