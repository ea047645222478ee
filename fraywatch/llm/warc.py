"""Web archives: write pages as WARC 1.1 records in deterministic shards, and read them back.

Records are range-sorted by page id.  Every record is a gzip member of its own, so a reader can start
at any record, and files roll over by compressed size.  HTTP and WARC headers, lengths and digests are
made anew from the payload.  Of the records with one payload, the one with the largest id carries it;
the others become ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from gzip import GzipFile
from io import BytesIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraywatch.llm import files
from fraywatch.session import stored

SHARD_BYTES = 64 << 20  # uncompressed; each shard is written and read by a task of its own
FILE_BYTES = 1 << 30
SMALLEST_REVISIT = 1000
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(pages: DataFrame, out: str, page_id: str = "page_id", url: str = "url", html: str = "html",
               date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES,
               file_bytes: int = FILE_BYTES) -> list[dict]:
    """Write one record per row of ``pages`` under the new folder ``out``; returns the manifest.

    A null ``html`` is an empty payload, a null ``url`` an empty target, and a null id is written as
    ``null`` and sorted first.  Payloads under 1000 bytes are always written in full.  If rows repeat an
    id and payload, the first carries the payload.  Other columns are ignored.  Equal rows give equal files.
    """
    rec = pages.select(F.col(page_id).cast("long").alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                       F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    narrow = rec.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("n"))
    narrow = narrow.filter(F.col("n") >= SMALLEST_REVISIT)
    repeated = stored(narrow.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
                      .filter("copies > 1").drop("copies"), "warc-repeats")
    # Only ids travel through this join.  In the sorted shards each of its rows comes just before its page.
    marks = narrow.join(repeated, "digest").select("page_id", "digest", "keeper")
    rows = marks.withColumn("_page", F.lit(False)).unionByName(rec.withColumn("_page", F.lit(True)),
                                                               allowMissingColumns=True)
    rows = files.sharded(rows, "page_id", F.coalesce(F.length("payload"), F.lit(0)), shard_bytes)
    rows = rows.sortWithinPartitions("_shard", F.col("page_id").asc_nulls_first(), "_page", "url", "payload")

    def encode(batches, roll):
        page, keepers, carried = object(), {}, set()
        for batch in batches:
            for r in batch.to_pylist():
                if r["page_id"] != page:
                    page, keepers, carried = r["page_id"], {}, set()
                if not r["_page"]:
                    keepers[r["digest"]] = r["keeper"]
                    continue
                digest = hashlib.sha1(r["payload"])
                name = digest.hexdigest()
                revisit = name in keepers and (keepers[name] != page or name in carried)
                carried.add(name)
                roll.write(r["_shard"], _record(page, r["url"], r["payload"], digest.digest(), date,
                                                keepers[name] if revisit else None, revisit))

    return files.write_files(rows, out, ".warc.gz", file_bytes, encode)


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'null' if page_id is None else page_id}>"


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _record(page_id, url, payload, digest, date, refers_to, revisit) -> bytes:
    """One record as a gzip member: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    target = url.replace("\r", "%0D").replace("\n", "%0A")
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _uri(page_id)),
            ("WARC-Date", date), ("WARC-Target-URI", target)]
    if revisit:
        head += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", _uri(refers_to))]
    head += [("WARC-Payload-Digest", _base32(digest)), ("WARC-Block-Digest", _base32(hashlib.sha1(block).digest())),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    gz = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gz.compress(text.encode() + block + b"\r\n\r\n") + gz.flush()


def read_warc(spark: SparkSession, manifest: list[dict], payloads: bool = True) -> DataFrame:
    """The records of the archives in ``manifest``, one row each.

    ``payload_bytes`` and ``payload_digest`` (lower-case hex SHA-1) describe the full payload, also of a
    revisit.  They are recomputed for stored payloads, and a record that contradicts its headers raises.
    ``payload`` is null for revisits, and for all if ``payloads`` is false.
    """
    if not manifest:
        return spark.createDataFrame([], RECORDS)

    def task(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, path = files.open_store(path)
                with store.open_input_stream(path, compression=None) as raw, GzipFile(fileobj=raw) as f:
                    rows, held = [], 0
                    while f.readline():
                        rows.append(_parse(f, payloads))
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return files.files_table(spark, [{"path": m["path"]} for m in manifest]).mapInArrow(task, RECORDS)


def _headers(f) -> dict[str, str]:
    out = {}
    while (line := f.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _parse(f, payloads: bool) -> dict:
    head = _headers(f)
    block = BytesIO(f.read(int(head["content-length"])))
    f.read(4)
    block.readline()
    size, payload = int(_headers(block)["content-length"]), block.read()
    revisit = head["warc-type"] == "revisit"
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")) if revisit else hashlib.sha1(
        payload).digest()
    if not revisit and (len(payload) != size or _base32(digest) != head["warc-payload-digest"]):
        raise ValueError(f"damaged record {head['warc-record-id']}")
    number = lambda uri: None if uri in (None, _uri(None)) else int(uri.removeprefix("<urn:page:").rstrip(">"))
    return {"page_id": number(head["warc-record-id"]), "url": head["warc-target-uri"], "record_type": head["warc-type"],
            "refers_to": number(head.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest.hex(),
            "payload": payload if payloads and not revisit else None}


_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])
