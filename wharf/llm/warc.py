"""Write pages as WARC archives and read archives back in parallel.

An archive is a chain: each record states its length and so where the next one
starts.  Reading tasks work on parts of a file and see only places where a
record could start, some of them inside payloads.  They report each candidate
with the place it points to; following these pointers from the start of the file
in doubling steps leaves the true records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.common import table
from wharf.session import fresh_work_path, stage

MAGIC = b"WARC/1.1\r\n"
END = "\r\n\r\n"
#: Smaller payloads are stored with every record.
LEAST_SHARED_BYTES = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each page below ``path``.

    Of pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one
    with the smallest page_id becomes a ``response`` with the payload, the
    others ``revisit`` records that refer to it.  Null HTML is an empty
    payload, a null URL an empty target; control characters and blanks in URLs
    are left out.  Rows that repeat a page are written each."""
    payload = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(pages["url"], F.lit("")), r"[\x00-\x20\x7f]", "").alias("url"),
        payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
        (F.octet_length(payload) >= LEAST_SHARED_BYTES).alias("large"),
    )
    groups = rows.where("large").groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    shared, _ = stage(groups.where("first_id < last_id").select("digest", "first_id"), "warc")
    joined = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("large") & (F.col("page_id") != F.col("first_id")), F.lit(False))
    block = F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP), "payload"))
    record = F.concat(
        F.lit(MAGIC.decode()),
        F.lit("WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        "url",
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(END),
        block,
    )
    joined.select(record.alias("value")).write.option("lineSep", END).text(path)


def _headers(piece: bytes) -> dict[str, str] | None:
    """Header fields of a record and the length of its head; None when the
    bytes after the magic are no complete head."""
    end = piece.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = (line.partition(":") for line in piece[:end].decode("utf-8", "replace").split("\r\n"))
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    return fields | {"head": end + 4} if fields.get("content-length", "").isdigit() else None


def _payload(fields: dict, block: bytes) -> bytes:
    """What a record's block carries behind the HTTP head, if it has one."""
    return block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block


def _page_of(uri: str) -> int | None:
    number = uri.strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


_RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _described(piece: bytes) -> tuple[int, tuple]:
    """Length of the record whose bytes follow a magic, 0 if there is none, and
    its description; the payload's size and digest are null where the record
    is longer than the piece.  Revisits have the digest of the payload that they
    stand for, as their head states it."""
    fields = _headers(piece)
    if fields is None:
        return 0, (None,) * 5
    length = int(fields["content-length"])
    ids = (_page_of(fields.get("warc-record-id", "")), fields.get("warc-type"), _page_of(fields.get("warc-refers-to", "")))
    total = len(MAGIC) + fields["head"] + length + len(END)
    if fields["head"] + length > len(piece):
        return total, (*ids, None, None)
    payload = _payload(fields, piece[fields["head"] : fields["head"] + length])
    if ids[1] == "revisit":
        return total, (*ids, len(payload), fields.get("warc-payload-digest", "").removeprefix("sha256:"))
    return total, (*ids, len(payload), hashlib.sha256(payload).hexdigest())


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives' bytes cut at every magic, in file order within a part."""
    lines = spark.read.option("lineSep", MAGIC.decode()).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("value"))


def _numbered(incoming: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, part, number within the part, and bytes of each piece."""
    current, number = None, 0
    for batch in incoming:
        for file, part, value in zip(*[c.to_pylist() for c in batch.columns]):
            number = number + 1 if (file, part) == current else 0
            current = (file, part)
            yield file, part, number, value


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_PLACE = [("file", pa.string()), ("part", pa.int64()), ("number", pa.int64())]
_RECORD_FIELDS = [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]


def reachable(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates are reached from the one at 0 by following successors,
    in as many steps as the chain's length has binary digits."""
    n = len(starts)
    jump = np.searchsorted(starts, successors)
    jump = np.append(np.where((jump < n) & (starts[np.minimum(jump, n - 1)] == successors), jump, n), n)
    found = np.zeros(n + 1, bool)
    found[np.flatnonzero(starts == 0)] = True
    while (jump[:n] < n).any():
        found[jump[found]] = True
        jump = jump[jump]
    found[jump[found]] = True
    return found[:n]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives below ``path``: ``page_id``,
    ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``
    (SHA-256) of the payload found in the record.

    Only small descriptions are gathered per file.  Payloads are digested by
    the task that reads them; one that contains the magic itself is put
    together from its pieces afterwards.  Bytes that no chain from the start of
    a file reaches are no records; empty files have none."""

    def candidates(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((f, p, n, len(v), *(lambda d: (d[0], *d[1]))(_described(v))) for f, p, n, v in _numbered(incoming))
        return _in_batches(rows, pa.schema([*_PLACE, ("size", pa.int64()), ("length", pa.int64()), *_RECORD_FIELDS]))

    place = "file string, part long, number long"
    described, _ = stage(_pieces(spark, path).mapInArrow(candidates, f"{place}, size long, length long, {_RECORD}"), "warc")

    def chained(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "number"]).reset_index(drop=True)
        # The first piece is what stands before the first magic.
        ends = np.cumsum(rows["size"].to_numpy() + len(MAGIC))
        starts = np.concatenate([[0], ends[:-1]]) - len(MAGIC)
        true = reachable(starts, np.where(rows["length"] > 0, starts + rows["length"], -1))
        rows["record"] = np.where(starts >= 0, np.cumsum(true), 0)
        rows["start"] = true
        open_records = rows["record"][true & rows["payload_digest"].isna()]
        return rows[true | rows["record"].isin(open_records)].drop(columns=["size", "length"])

    kept, _ = stage(
        described.groupBy("file").applyInPandas(chained, f"{place}, {_RECORD}, record long, start boolean"),
        "warc",
    )
    whole = kept.where("start and payload_digest is not null").select(*[n for n, _ in _RECORD_FIELDS])
    heads = kept.where("start and payload_digest is null").select("file", "record")
    wanted, _ = stage(kept.join(heads, ["file", "record"], "left_semi").select("file", "part", "number", "record"), "warc")

    def contents(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_numbered(incoming), pa.schema([*_PLACE, ("value", pa.binary())]), 50)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        record = MAGIC.join(rows.sort_values(["part", "number"])["value"])
        return pd.DataFrame([_described(record)[1]], columns=[n for n, _ in _RECORD_FIELDS])

    pieces = _pieces(spark, path).mapInArrow(contents, f"{place}, value binary")
    rest = pieces.join(wanted, ["file", "part", "number"]).groupBy("file", "record").applyInPandas(joined, _RECORD)
    return whole.union(rest)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write all pages as archives, read these back, and return a row per page:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``.  Revisits show the payload of the response they refer to."""
    write_archives(pages, path)
    records, _ = stage(read_archives(pages.sparkSession, path), "warc")
    responses = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest")
    )
    # One page may occur with several payloads, so the digest has to agree, too.
    same = responses.dropDuplicates(["refers_to", "full_digest"]).withColumnRenamed("refers_to", "response_id")
    revisits = records.where("record_type = 'revisit'").join(same, (F.col("refers_to") == F.col("response_id")) & (F.col("payload_digest") == F.col("full_digest")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    full = revisits.select("page_id", "full_bytes", "full_digest", "record_type", "refers_to")
    return records.where("record_type = 'response'").select(*columns).union(full)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages below the shared folder and list the records."""
    return archive_pages(table(spark, sf_dir, "pages"), fresh_work_path(spark, "warc_archives"))
