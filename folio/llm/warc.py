"""Web archives with dictionary compression.

Archives are WARC files in which every record is a Zstandard frame of its own, so any
record can be read by itself.  A dictionary trained on the archive's first records is
embedded in a leading skippable frame and makes small records compress well.  A page
whose payload an earlier page already holds becomes a revisit record that refers to it.

A task writes archives of up to ``ARCHIVE_BYTES`` and holds no more than the records the
dictionary is trained on.  The table of archives names stretches of whole records, so
that a long archive is read by several tasks.
"""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.shared_files import new_name, output, read_range
from folio.sources.scratch import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 8 << 20
ARCHIVE_BYTES = 1 << 30
STRETCH_BYTES = 8 << 20
MIN_SHARED_BYTES = 100
LEVEL = 3

STRETCH = "path string, dictionary_bytes bigint, start bigint, stop bigint"
RECORD = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
          "url string")


def _page_urn(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, written_at: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_page_urn(page_id)}",
            f"WARC-Date: {written_at}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # Only characters that would break the header line are escaped.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: quote(m[0], safe=""), url))
    if revisit:
        head += [f"WARC-Refers-To: {_page_urn(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What a record says of its page; a response's payload is measured and hashed anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    response = fields["WARC-Type"] == "response"
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if response and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": number(fields["WARC-Record-ID"]), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
            "url": None if url is None else re.sub(r"%([0-7][0-9A-F])", lambda m: chr(int(m[1], 16)), url)}


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``samples``, or made of their text where they are too few to train on."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    if size >= 1024 and len(samples) >= 8:
        try:
            return zstandard.train_dictionary(size, samples)
        except zstandard.ZstdError:  # all samples alike: nothing to tell apart
            pass
    return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write_archive(records, path: str):
    """Write records to ``path`` up to ``ARCHIVE_BYTES``; the stretches written."""
    first, held = [], 0
    for data in records:
        first.append(data)
        held += len(data)
        if held >= TRAINING_BYTES:
            break
    if not first:
        return []
    dictionary = _dictionary(first)
    raw = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    stretches, at = [], 8 + len(raw)
    with output(path) as out:
        out.write(DICTIONARY_MAGIC.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw)
        start, plain = at, 0

        def put(data):
            nonlocal at, start, plain
            at += out.write(compressor.compress(data)) or 0
            plain += len(data)
            if plain >= STRETCH_BYTES:
                stretches.append((start, at))
                start, plain = at, 0

        first.reverse()
        while first:
            put(first.pop())
        for data in records:
            put(data)
            if at >= ARCHIVE_BYTES:
                break
        if at > start:
            stretches.append((start, at))
    return [{"path": path, "dictionary_bytes": len(raw), "start": a, "stop": b} for a, b in stretches]


def write_archives(pages: DataFrame, folder: str | None = None, written_at: str | None = None,
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record for every row of ``pages``; the table of archive stretches.

    A null page has an empty payload.  Of pages with equal payloads of at least
    ``MIN_SHARED_BYTES``, the one with the smallest id holds the payload and the others
    refer to it; rows without an id, and repeats of that smallest id, hold their own.
    """
    spark = pages.sparkSession
    folder = folder or fresh_dir(spark, "archives")
    written_at = written_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where((F.length("payload") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where(F.col("first") < F.col("last")))
    revisits = (rows.select("page_id", "digest").join(shared, "digest").where(F.col("page_id") > F.col("first"))
                .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), F.col("first").alias("refers_to")).distinct())
    typed = rows.join(revisits, (F.col("page_id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").select(
        "page_id", "url", "payload", "digest", "refers_to")

    def write(batches):
        records = (record(*(c[i].as_py() for c in (b.column("page_id"), b.column("url"), b.column("payload"), b.column("digest"),
                                                   b.column("refers_to"))), written_at) for b in batches for i in range(len(b)))
        while stretches := _write_archive(records, new_name(f"{folder}/files", "pages") + ".warc.zst"):
            yield pa.RecordBatch.from_pylist(stretches, pa.schema([("path", pa.string()), ("dictionary_bytes", pa.int64()),
                                                                   ("start", pa.int64()), ("stop", pa.int64())]))

    typed.mapInArrow(write, STRETCH).write.parquet(f"{folder}/written")
    return spark.read.schema(STRETCH).parquet(f"{folder}/written")


def read_archives(stretches: DataFrame) -> DataFrame:
    """Every record: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])

    def read(batches):
        for batch in batches:
            for s in batch.to_pylist():
                frame = read_range(s["path"], 0, 8 + s["dictionary_bytes"])
                if int.from_bytes(frame[:4], "little") != DICTIONARY_MAGIC:
                    raise ValueError(f"{s['path']} has no dictionary frame")
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(frame[8:]))
                data, found = read_range(s["path"], s["start"], s["stop"]), []
                while data:
                    one = decompressor.decompressobj()
                    found.append(parse_record(one.decompress(data)))
                    data = one.unused_data
                yield pa.RecordBatch.from_pylist(found, schema)

    each = stretches.repartition(max(1, stretches.count()))
    return each.mapInArrow(read, RECORD)
