"""Web archives (WARC) written with an index, and read by byte range through it.

Method: index first. Each record's file, offset, length, URL and digest are noted
as it is written. A reader sorts the index rows it wants by place and fetches
neighbouring records in one request. Records are single gzip members, so any
range that starts at one can be read on its own.

Files go through pyarrow's file systems: a shared folder, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_COLUMNS = ["id", "file", "offset", "length", "url", "payload_digest", "payload_bytes", "record_type", "refers_to"]
INDEX_SCHEMA = (
    "id {id}, file string, offset long, length long, url string, payload_digest string, payload_bytes long, "
    "record_type string, refers_to {id}"
)
MAX_GAP, MAX_RANGE = 64 << 10, 8 << 20
SPLIT_BYTES = 32 << 20  # index rows of one file go to different readers beyond so many bytes


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of `pages` under `folder` and return the index.

    Of rows with equal payloads of at least `min_revisit_bytes` bytes, that with
    the largest id is a `response` and the others are `revisit` records that refer
    to it and hold no payload. NULL payloads count as empty, NULL URLs as "".
    Rows without an id are responses. Rows that repeat the largest id are too.

    Each attempt at a task writes a file of its own name; the index, itself kept
    as a table in `folder`, lists only files of tasks that succeeded.
    """
    spark = pages.sparkSession
    id_type = pages.schema[id_col].dataType.simpleString()
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    sized = pages.where((F.octet_length(body) >= min_revisit_bytes) & F.col(id_col).isNotNull())
    keyed = sized.select(F.col(id_col).alias("id"), F.sha1(body).alias("digest"))
    counted = keyed.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
    originals = counted.where("n > 1").drop("n")
    revisits = keyed.join(originals, "digest").where("id != refers_to").select("id", "digest", "refers_to").distinct()
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    index, schema = f"{folder}/index", INDEX_SCHEMA.format(id=id_type)
    written = rows.join(revisits, ["id", "digest"], "left").drop("digest").mapInArrow(_writer(f"{folder}/records"), schema)
    written.write.parquet(index)
    return spark.read.parquet(index)


def record_id(page) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def record(page, url: str, payload: bytes, refers_to, at: datetime) -> tuple[bytes, str]:
    """One WARC record, uncompressed, and its payload's SHA-1 in hexadecimal."""
    digest = hashlib.sha1(payload)
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page)),
        ("WARC-Date", at.strftime("%Y-%m-%dT%H:%M:%SZ")),
        ("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest.digest()).decode()),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n", digest.hexdigest()


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def _writer(folder: str):
    def write(batches):
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        now = datetime.now(timezone.utc)
        out, offset = None, 0
        for batch in batches:
            rows = []
            for page, url, payload, refers_to in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))):
                page, url, payload, refers_to = page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()
                data, digest = record(page, url, payload, refers_to, now)
                pack = zlib.compressobj(1, wbits=31)
                member = pack.compress(data) + pack.flush()
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(member)
                kind = "response" if refers_to is None else "revisit"
                rows.append((name, offset, len(member), url, digest, len(payload), kind))
                offset += len(member)
            if rows:
                file, at, length, url, digest, size, kind = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), file, at, length, url, digest, size, kind, batch.column("refers_to")],
                    names=INDEX_COLUMNS,
                )
        if out:
            out.close()

    return write


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records named by rows of an index, with `warc_type`, `warc_digest` (hexadecimal) and `payload`.

    Give any selection of index rows. They are sorted by place, and records less
    than `MAX_GAP` bytes apart come in one request of at most `MAX_RANGE` bytes
    (or one record). Type and digest are those in the record; revisits have no
    payload. A response whose payload does not match its digest raises an error.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    part = F.floor(F.col("offset") / SPLIT_BYTES)
    return (
        index.repartition("file", part)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(_reader(f"{folder}/records"), schema + ", warc_type string, warc_digest string, payload binary")
    )


def ranges(places: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Runs of (file, offset, length), sorted, that one request each can fetch: first and after-last position."""
    out, begin = [], 0
    for i in range(1, len(places) + 1):
        if i < len(places):
            file, offset, length = places[i]
            before = places[i - 1]
            near = file == before[0] and offset - before[1] - before[2] <= MAX_GAP
            if near and offset + length - places[begin][1] <= MAX_RANGE:
                continue
        out.append((begin, i))
        begin = i
    return out if places else []


def _reader(folder: str):
    def read(batches):
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for begin, end in ranges(places):
                if places[begin][0] != name:
                    if file:
                        file.close()
                    name = places[begin][0]
                    file = store.open_input_file(f"{path}/{name}")
                start = places[begin][1]
                data = file.read_at(places[end - 1][1] + places[end - 1][2] - start, start)
                rows = []
                for _, offset, length in places[begin:end]:
                    fields, payload = parse(zlib.decompress(data[offset - start : offset - start + length], wbits=31))
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record in {name} at {offset}")
                    rows.append((fields["WARC-Type"], digest, None if revisit else payload))
                part = batch.slice(begin, end - begin)
                found = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.string(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *found],
                                                 names=[*part.schema.names, "warc_type", "warc_digest", "payload"])
        if file:
            file.close()

    return read
