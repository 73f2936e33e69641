"""Web archives: writing captures as WARC files, and reading them back as nested rows.

Files go through Spark's text writer and reader with a blank line as separator, so they
can lie in any store that Spark knows. A record may hold blank lines of its own; the
reader puts it together again by its length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK = "\r\n\r\n"
_ANCHORS = ("response", "revisit", "resource")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a string or binary column in upper-case base32, as WARC digests have it."""
    digest = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, name: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record without the blank line that ends it; null headers are left out."""
    headers = {
        "WARC-Type": kind if isinstance(kind, Column) else F.lit(kind),
        "WARC-Record-ID": F.concat(F.lit("<"), name, F.lit(">")),
        **headers,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{k}: "), F.regexp_replace(v, r"[\r\n]+", " ")) for k, v in headers.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_BLANK), block)


def write_archives(captures: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write every row of ``captures`` as a response or revisit, a request and a metadata record.

    ``captures`` has capture_id (a unique URI), url, payload (string; null counts as
    empty), payload_digest, and refers_to: the capture_id that holds the same payload, or
    null to store it here. A revisit keeps the HTTP header with the payload's length. The
    files are gzipped and made in the new folder ``path``; a failed task leaves none.
    """
    payload, url = F.coalesce("payload", F.lit("")), F.col("url")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(_BLANK),
    )
    again = F.col("refers_to").isNotNull()
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": url}
    beside = common | {"WARC-Concurrent-To": F.concat(F.lit("<"), "capture_id", F.lit(">"))}
    response = _record(
        F.when(again, "revisit").otherwise("response"),
        F.col("capture_id"),
        common
        | {
            "WARC-Refers-To": F.concat(F.lit("<"), "refers_to", F.lit(">")),
            "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(again, http).otherwise(F.concat(http, payload)),
    )
    request = _record(
        "request",
        F.concat("capture_id", F.lit("#request")),
        beside | {"Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.regexp_replace(F.coalesce(url, F.lit("/")), r"\s", "%20"), F.lit(" HTTP/1.1" + _BLANK)),
    )
    metadata = _record(
        "metadata",
        F.concat("capture_id", F.lit("#metadata")),
        beside | {"Content-Type": F.lit("application/warc-fields")},
        F.lit("via: table\r\n"),
    )
    records = captures.select(F.explode(F.array(response, request, metadata)).alias("value"))
    records.write.option("lineSep", _BLANK).option("compression", "gzip").text(path)


def _records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (names in lower case) and block of every record, from text cut at blank lines."""
    blank = _BLANK.encode()
    for chunk in chunks:
        if not (head := chunk.strip(b"\r\n")):
            continue
        headers: dict[str, list[str]] = {}
        for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        length, parts, have = int(headers.get("content-length", ["0"])[0]), [], 0
        while have < length:
            part = next(chunks, None)
            if part is None:
                raise ValueError("an archive ends inside a record")
            parts += [part, blank]
            have += len(part) + len(blank)
        yield headers, b"".join(parts)[:length]


_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "target_uri": "string",
    "date": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "content": "binary",
}


def read_archives(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """The records of gzipped WARC files, one row each.

    payload_bytes and payload_digest are those of the full HTTP payload: measured on what a
    response holds, and taken from its headers for a revisit. ``content`` is the payload
    of a response, or else the record's block; it is null if ``content`` is false.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            types = [pa.list_(pa.string()) if t.startswith("array") else {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string()) for t in _COLUMNS.values()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names=list(_COLUMNS))

        held = 0
        for headers, block in _records(v.as_py() for b in batches for v in b.column(0)):
            one = lambda name, headers=headers: headers.get(name, [None])[0]
            size = digest = None
            kind = one("warc-type")
            if kind in _ANCHORS and (one("content-type") or "").startswith("application/http"):
                head, _, block = block.partition(_BLANK.encode())
                size, digest = len(block), base64.b32encode(hashlib.sha1(block).digest()).decode()
            if kind == "revisit":
                lengths = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")] if size is not None else []
                size = int(lengths[0]) if lengths else None
                digest = (one("warc-payload-digest") or "").removeprefix("sha1:") or None
            ids = [x.strip("<>") for x in headers.get("warc-concurrent-to", [])]
            named = [(one(k) or "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to")]
            rows.append((named[0], kind, one("warc-target-uri"), one("warc-date"), ids, named[1], size, digest, block if content else None))
            held += len(block) if content else 0
            if len(rows) >= 2000 or held > 1 << 24:
                held = 0
                yield batch()
        if rows:
            yield batch()

    lines = spark.read.option("lineSep", _BLANK).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, ", ".join(f"{k} {t}" for k, t in _COLUMNS.items()))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, from records joined by their concurrent-to identifiers.

    Returns capture_id, response (a response, revisit or resource record), request, and
    metadata (array). Either side may name the other. Records that name no response, or
    one that isn't there, give a row with a null response.
    """
    anchor = F.col("record_type").isin(*_ANCHORS)
    responses, others = records.filter(anchor), records.filter(~anchor & (F.col("record_type") != "warcinfo"))
    named = responses.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("named_by"))
    others = others.join(named, "record_id", "left").withColumn(
        "capture_id", F.coalesce("named_by", F.get("concurrent_to", F.lit(0)), "record_id")
    )
    whole = F.struct(*_COLUMNS)
    tagged = responses.select(F.col("record_id").alias("capture_id"), "record_type", whole.alias("record")).unionByName(
        others.select("capture_id", "record_type", whole.alias("record"))
    )
    return tagged.groupBy("capture_id").agg(
        F.first(F.when(anchor, F.col("record")), ignorenulls=True).alias("response"),
        F.first(F.when(F.col("record_type") == "request", F.col("record")), ignorenulls=True).alias("request"),
        F.collect_list(F.when(~anchor & (F.col("record_type") != "request"), F.col("record"))).alias("metadata"),
    )
