"""Web pages as WARC archives: writing, reading, and joining segmented records.

Archives are gzip files of WARC records.  Spark's text source cuts them at the
start of records while it streams them, so a file is never held in memory.
Records larger than a limit are split into continuation records, which may lie
anywhere in the archives and are joined by their origin when read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .common import store

MARK = b"WARC/1."
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
#: Smallest payload for which a copy is stored as a reference.
LEAST_SHARED = 100
RECORD = "record_id string, type string, uri string, refers_to string, digest string, segment int, origin string, total long, block binary"


def archive_rows(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html") -> DataFrame:
    """(id, uri, payload, digest, first): the rows to archive; `first` is the
    smallest id with the same payload, if that has LEAST_SHARED bytes.

    Null payloads are empty.  Rows alike in id and payload are archived once.
    """
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit("")).cast("binary")
    rows = pages.select(pages[id_col].alias("id"), pages[uri_col].cast("string").alias("uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    keys = store(rows.select("id", "digest", F.octet_length("payload").alias("size")), "payloads")
    shared = (keys.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1"))
    repeated = keys.groupBy("id", "digest").count().where("count > 1")
    later = store(keys.join(store(shared, "shared"), "digest").where("not id <=> first").select("id", "digest", "first").distinct(), "later")
    if not repeated.isEmpty():
        rows = rows.dropDuplicates(["id", "digest"])
    later = later.withColumnRenamed("id", "later_id").withColumnRenamed("digest", "later_digest")
    return (rows.join(later, rows["id"].eqNullSafe(later["later_id"]) & (rows["digest"] == later["later_digest"]), "left")
            .select("id", "uri", "payload", "digest", "first"))


def write_archives(rows: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write the rows of `archive_rows` to gzip archives in a new folder.

    A payload is stored as an HTTP response in chunked transfer framing.  Rows
    with a `first` become revisits of that row's response, without a body.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                name = f"<urn:page:{row['id']}:{row['digest']}>"
                head = {"WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", "", row["uri"] or "") or None,
                        "WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
                if row["first"] is not None:
                    head["WARC-Refers-To"] = f"<urn:page:{row['first']}:{row['digest']}>"
                    head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                else:
                    body = row["payload"]
                    block += b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in
                                      (body[i : i + chunk_bytes] for i in range(0, len(body), chunk_bytes))) + b"0\r\n\r\n"
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                for number, part in enumerate(parts, 1):
                    more = {"WARC-Type": "continuation" if number > 1 else "response" if row["first"] is None else "revisit",
                            "WARC-Record-ID": name if number == 1 else f"{name[:-1]}:{number}>", "WARC-Date": "1970-01-01T00:00:00Z"}
                    more |= head if number == 1 else {"WARC-Segment-Origin-ID": name}
                    if len(parts) > 1:
                        more["WARC-Segment-Number"] = number
                        more["WARC-Segment-Total-Length"] = len(block) if number == len(parts) else None
                    more["Content-Length"] = len(part)
                    lines = "".join(f"{k}: {v}\r\n" for k, v in more.items() if v is not None)
                    out.append(MARK + b"1\r\n" + lines.encode() + b"\r\n" + part + b"\r\n")
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    (rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(folder))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the gzip archives in a folder, segments still apart: RECORD.

    A gzip file is read by one task in order, so a record that contains the
    text at which files are cut is put together again by its declared length.
    A record cut short at the end of a file is left out.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        held, of = b"", None
        for batch in batches:
            out = []
            for piece, file in zip(batch["piece"], batch["file"].to_pylist()):
                piece = piece.as_buffer().to_pybytes()
                held, of = (held + MARK + piece if held and of == file else piece), file
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    continue
                fields = dict(line.split(": ", 1) for line in held[:end].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
                fields = {k.lower(): v.strip() for k, v in fields.items()}
                size = int(fields.get("content-length", 0))
                if len(held) < end + 4 + size:
                    continue
                number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
                out.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                            fields.get("warc-payload-digest"), number and int(number), fields.get("warc-segment-origin-id"),
                            total and int(total), held[end + 4 : end + 4 + size]))
                held = b""
            kinds = [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    pieces = spark.read.option("lineSep", MARK.decode()).text(folder)
    return pieces.select(F.col("value").cast("binary").alias("piece"), F.input_file_name().alias("file")).mapInArrow(parse, RECORD)


def join_segments(records: DataFrame) -> DataFrame:
    """Records with their continuations joined, in the columns of RECORD, and
    `complete`: every segment is there once and the total length is right.
    Segments delivered twice count once.  Only segmented records are moved."""
    whole = records.where("segment is null").withColumn("complete", F.lit(True))
    first = "max_by({0}, segment = 1)"
    columns = [c.split()[0] for c in RECORD.split(", ")]
    joined = (records.where("segment is not null").withColumn("name", F.coalesce("origin", "record_id"))
              .groupBy("name")
              .agg(*[F.expr(first.format(c)).alias(c) for c in ("record_id", "type", "uri", "refers_to", "digest")],
                   F.max("segment").alias("segment"), F.first("name").alias("origin"), F.max("total").alias("total"),
                   F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"))
              .withColumn("block", F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.block))"))
              .withColumn("complete", F.expr("size(parts) = segment and coalesce(octet_length(block) = total, false)")))
    return whole.unionByName(joined.select(*columns, "complete"))


def unchunk(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; the rest after a broken chunk is left out."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0:
        size = re.match(rb"[0-9a-fA-F]+", body[at:end])
        if not size or not int(size[0], 16):
            break
        out.append(body[end + 2 : end + 2 + int(size[0], 16)])
        at = end + 4 + int(size[0], 16)
    return b"".join(out)


@F.pandas_udf(BinaryType())
def http_payload(blocks: pd.Series) -> pd.Series:
    """The decoded body of each HTTP response; null for a null block."""
    def body(block: bytes | None) -> bytes | None:
        if block is None:
            return None
        head, _, rest = bytes(block).partition(b"\r\n\r\n")
        return unchunk(rest) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else rest

    return blocks.map(body)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, type, uri, refers_to, payload_bytes, payload_digest, payload, complete)
    of every response and revisit in the archives.

    Size and digest of a revisit are those of the response it refers to (null
    if that is missing); its payload is null.
    """
    pages = join_segments(read_records(spark, folder)).where("type in ('response', 'revisit')")
    pages = pages.withColumn("payload", F.when(F.col("type") == "response", http_payload("block")))
    pages = store(pages.select("record_id", "type", "uri", "refers_to", "payload", "complete",
                               F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "pages")
    target = pages.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("target_bytes"),
                                                     F.col("payload_digest").alias("target_digest"))
    revisits = (pages.where("type = 'revisit'").join(target, "refers_to", "left")
                .withColumn("payload_bytes", F.col("target_bytes")).withColumn("payload_digest", F.col("target_digest")))
    return pages.where("type = 'response'").unionByName(revisits.select(pages.columns))
