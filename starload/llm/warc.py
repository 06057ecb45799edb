"""Web archives (WARC 1.1) whose records are compressed one by one with a shared dictionary.

A record of a few kilobytes compresses badly alone, but each must be readable
alone. So every archive trains a Zstandard dictionary from its own first
records, carries it in a skippable frame at its head, and holds one frame for
each record. Payloads that repeat are stored once; later pages revisit them.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import utf8

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_COLUMNS = (
    "record_type string, page_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def train_dictionary(records: list[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary from sample records; where they are too few to train one, their last bytes."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:]


def _record_id(page_id: str | None, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {copy}')}>"


def _record(page_id: str | None, url: str | None, payload: bytes, digest: str, date: str, response_id: str | None, copy: int, revisit: bool) -> bytes:
    """A response, or a revisit that keeps only the HTTP header of its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, copy),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["X-Page-ID"] = quote(page_id)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(response_id, digest)
        if response_id is not None:
            fields["X-Refers-To-Page-ID"] = quote(response_id)
    block = http if revisit else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write_archive(records: Iterator[bytes], out: io.RawIOBase, sample_bytes: int, archive_bytes: int) -> tuple[int, int]:
    """Writes one archive of up to about ``archive_bytes``; returns the records and bytes written."""
    sample, held = [], 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held >= sample_bytes:
            break
    dictionary = train_dictionary(sample)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=3)
    compressor = zstandard.ZstdCompressor(dict_data=shared)
    count, written = 0, 8 + len(dictionary)
    for source in (sample, records):
        for record in source:
            frame = compressor.compress(record)
            out.write(frame)
            count, written = count + 1, written + len(frame)
            if source is records and written >= archive_bytes:
                return count, written
    return count, written


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    revisit_from: int = 0, sample_bytes: int = 2 << 20, archive_bytes: int = 256 << 20, date: str | None = None,
) -> DataFrame:
    """Archives every page below ``folder``, a new folder on storage that all executors share.

    Returns ``path, records, bytes`` of each archive. Of pages with equal
    payloads of at least ``revisit_from`` bytes, the one with the smallest id is
    stored and the others revisit it; of repeated rows of that page, the first.
    Null ids come last, a null payload is empty, and a page without an address
    is archived as about:blank. Pages are dealt out by id, so copies of one
    payload don't meet in one task. An archive is written under a name of its
    own by each attempt at a task, and only those that ended well are listed.
    ``folder`` must be a path that pyarrow can open.
    """
    spark = pages.sparkSession
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), utf8(pages[html]).alias("payload"))
    # A null id leaves only the digest, so it differs from every other id.
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("key", F.concat_ws(" ", "digest", F.col("page_id").cast("string")))
    keys = rows.where(F.octet_length("payload") >= revisit_from).select("key", "page_id", "digest")
    repeated = keys.groupBy("digest").agg(F.min("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    stored_as = keys.distinct().join(repeated, "digest").select(F.col("key").alias("to_key"), "response_id")
    dealt = (
        rows.repartition("key").join(stored_as, F.col("key") == F.col("to_key"), "left")
        .select(
            F.col("page_id").cast("string").alias("page_id"), "url", "payload", F.col("to_key").isNotNull().alias("shared"),
            F.col("response_id").cast("string").alias("response_id"), "digest", "key",
        )
        .sortWithinPartitions("key").drop("key")
    )

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
        last, copy = None, 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                copy = copy + 1 if (r.page_id, r.digest) == last else 0
                last = (r.page_id, r.digest)
                revisit = r.shared and (copy > 0 or r.page_id != r.response_id)
                digest = b32encode(bytes.fromhex(r.digest)).decode()
                yield _record(r.page_id, r.url, r.payload, digest, date, r.response_id, copy, revisit)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        waiting = records(batches)
        for first in waiting:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}") as out:
                count, size = write_archive(_chained(first, waiting), out, sample_bytes, archive_bytes)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count], "bytes": [size]})

    columns = "path string, records long, bytes long"
    dealt.mapInPandas(write, columns).write.parquet(f"{folder}/archives")
    return spark.read.schema(columns).parquet(f"{folder}/archives")


def _chained(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archive(source: io.RawIOBase) -> Iterator[dict]:
    """The records of one archive, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    stream = io.BufferedReader(decompressor.stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = dict(iter(lambda: tuple(stream.readline().decode().rstrip("\r\n").split(": ", 1)), ("",)))
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        full = int(http.rsplit(b"Content-Length: ", 1)[1])
        response = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if response and (len(payload) != full or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page, other = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
        yield {
            "record_type": fields["WARC-Type"], "page_id": None if page is None else unquote(page),
            "refers_to": None if other is None else unquote(other), "target_uri": fields["WARC-Target-URI"],
            "payload_digest": digest, "payload_bytes": full, "payload": payload if response else None,
        }


def read_archives(archives: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the archives in column ``path``; each payload is checked against its digest.

    ``payload`` is null for a revisit, whose size and digest are those of the page it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name) as source:
                for record in read_archive(source):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 200
                    if held >= batch_bytes:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInPandas(read, RECORD_COLUMNS)
