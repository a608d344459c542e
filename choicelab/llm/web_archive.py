"""Web pages written as WARC archives with an index, and read back by byte range.

Each task writes its pages to one archive file, every record compressed on its own, and
returns an index row a record: file, offset, length, URL, digests. Spark commits those
rows as a table, so files of failed or repeated task attempts are never referred to.
Reading starts from any selection of index rows: they are sorted by file and offset,
neighbouring ranges are joined into one read, and each record is unpacked by itself.

Pages with equal payloads of at least ``LEAST_REVISIT`` bytes are stored once: the page
with the largest id is the response, the others are revisit records without payload
that refer to it.

Edge cases: a NULL page body is an empty payload. NULL URLs are written as an empty
target URI. Equal payloads below the bound are all responses. Line breaks in a URL are
percent-encoded, so they can't end the header. Page ids are unique; a page whose id is
NULL gets a record without a number.

Archives go to the shared checkpoint folder through Arrow's file systems, which open
local, HDFS and object-store paths alike.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.plans.workspace import run_folder

from .stored import stored

LEAST_REVISIT = 1000
LEVEL = 3
GAP = 1 << 16
READ = 1 << 23
STRETCH = 8 * READ
INDEX = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long, length long"


def record_roles(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``refers_to`` of the pages whose payload another page with a larger id holds too."""
    body = F.coalesce("html", F.lit(""))
    facts = pages.select("page_id", F.octet_length(body).alias("n"), F.sha2(body, 256).alias("digest")).where(F.col("n") >= LEAST_REVISIT)
    facts = stored(facts, "page-digests")
    last = facts.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return facts.join(last, "digest").where("page_id <> refers_to").select("page_id", "refers_to")


def pack_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit leaves its payload out."""
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    kind, number = "response" if refers_to is None else "revisit", "" if page_id is None else page_id
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{number}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: text/html; charset=utf-8",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + packer.flush()


def unpack_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    head, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def record_number(urn: str) -> int | None:
    """The page id in a record id, or None if it has none."""
    digits = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and returns the index."""
    folder = folder or run_folder(pages.sparkSession, "archives")
    roles = stored(record_roles(pages), "page-roles")
    rows = pages.select("page_id", "url", "html").join(roles, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                digest = hashlib.sha1(payload).hexdigest()
                packed = pack_record(page_id, url, payload, digest, refers_to)
                out.write(packed)
                index.append((page_id, url, len(payload), digest, "response" if refers_to is None else "revisit", refers_to, name, at, len(packed)))
                at += len(packed)
            if index:
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                names = [c.split()[0] for c in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*index), kinds)], names=names)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, INDEX), "archive-index").withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records of the given index rows: header facts, ``payload``, and the index's ``payload_bytes``.

    Rows of one stretch of a file meet in one task, which reads neighbouring ranges at once.
    The number of tasks follows the bytes to read and unpack, not the size of the index.
    """
    stretch = F.floor(F.col("offset") / STRETCH)
    size = index.agg(F.sum(F.col("length") + F.col("payload_bytes"))).first()[0] or 0
    tasks = 1 + size // STRETCH
    ranges = index.select("file", "offset", "length", "payload_bytes").repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths, sizes = (batch[c].to_pylist() for c in ("file", "offset", "length", "payload_bytes"))
            first = 0
            while first < len(files):
                last, end = first, offsets[first] + lengths[first]
                while last + 1 < len(files) and files[last + 1] == files[first] and offsets[last + 1] <= end + GAP and offsets[last + 1] + lengths[last + 1] <= offsets[first] + READ:
                    last += 1
                    end = max(end, offsets[last] + lengths[last])
                where = files[first]
                store, path = fs.FileSystem.from_uri(where) if "://" in where or where.startswith("file:") else (fs.LocalFileSystem(), where)
                with store.open_input_file(path) as file:
                    data = file.read_at(end - offsets[first], offsets[first])
                found = []
                for i in range(first, last + 1):
                    at = offsets[i] - offsets[first]
                    fields, payload = unpack_record(data[at : at + lengths[i]])
                    found.append((record_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], record_number(fields.get("WARC-Refers-To", "")), fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload.decode(), sizes[i]))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], names=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload", "payload_bytes"])
                first = last + 1

    return ranges.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload string, payload_bytes long")
