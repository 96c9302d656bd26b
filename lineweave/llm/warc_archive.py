"""Writing pages to WARC archives, and reading archives back.

Records are sorted by page over shards and written to gzip files that roll over at a
given compressed size.  The shards' borders follow from the pages alone, so writing the
same pages again gives the same files.  A task writes under a temporary name that no
other attempt uses and reports it in its manifest row.  Only files named in the
stored manifest are then given their final names, so a retried or lost task leaves
nothing that a reader takes for part of the archive.

Of records with equal payloads the one with the smallest page id holds it; the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.session import stored

#: Pages drawn for each border between shards.
DRAWN = 50
MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _header_safe(value: str) -> str:
    return "".join("%%%02X" % ord(c) if c in "\r\n" else c for c in value)


def format_record(page_id, url, html, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; its headers come from the page alone, so reruns give equal bytes."""
    payload = b"" if refers_to is not None else (html or "").encode("utf-8", "replace")
    size = len((html or "").encode("utf-8", "replace"))
    name = "" if page_id is None else str(page_id)
    headers = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {url}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": _header_safe(url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Page-ID": name,
        "X-Payload-Length": str(size),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["X-Refers-To-Page-ID"] = str(refers_to)
    headers["Content-Type"] = "text/html; charset=utf-8"
    headers["Content-Length"] = str(len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + payload + b"\r\n\r\n"


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def with_revisits(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``digest`` with ``refers_to`` for repeated payloads.

    Payloads are equal if their digests and lengths are.  Those shorter than
    ``min_payload`` bytes are always stored in full.
    """
    text = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", "html", F.sha1(text).alias("_sha1"), F.length(text).alias("_size"))
    first = (
        digested.where(F.col("_size") >= min_payload)
        .groupBy(F.col("_sha1").alias("_of"), F.col("_size").alias("_long"))
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    # Once written its size is known: if few payloads repeat, pages are not shuffled to find them.
    first = stored(first, "repeated-payloads")
    joined = digested.join(first, (F.col("_sha1") == F.col("_of")) & (F.col("_size") == F.col("_long")), "left")
    return joined.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to"))


def _place(page_id, url) -> tuple:
    """Order of records: by page id, then URL, those without first."""
    return (page_id is not None, page_id or 0, url or "")


def shard_borders(pages: DataFrame, shards: int) -> list[tuple]:
    """Places that cut ``pages`` into about equal shards; equal pages give equal borders.

    They are taken evenly from the pages whose hash is small enough, about ``DRAWN`` a shard.
    """
    steps = 1 << 30
    limit = steps * DRAWN * shards // max(pages.count(), 1)
    drawn = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(steps)) < limit).select("page_id", "url").toArrow()
    places = sorted(set(map(_place, drawn.column("page_id").to_pylist(), drawn.column("url").to_pylist())))
    return [places[len(places) * k // shards] for k in range(1, shards)] if places else []


def write_archive(pages: DataFrame, folder: str, shards: int | None = None, roll_bytes: int = 64 << 20, date: str = "2000-01-01T00:00:00Z", min_payload: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``.

    Returns the manifest: final name, records, bytes and checksum of each file.  ``shards``
    tasks write, by default as many as Spark shuffles to.
    ``folder`` is a URI that both Spark and pyarrow reach.  Null html is an empty
    payload.  Rows that repeat the smallest page id of a payload are all stored in
    full; rows without an id that repeat a payload refer to its smallest id.  An empty
    table gives an empty manifest.  Other columns are ignored.
    """
    folder = folder.rstrip("/")
    records = with_revisits(pages, min_payload)
    shards = shards or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = shard_borders(pages, shards)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series, url: pd.Series) -> pd.Series:
        places = (_place(None if i is None else int(i), u) for i, u in zip(page_id, url, strict=True))
        return pd.Series([bisect_right(borders, place) for place in places], dtype="int32")

    order = [F.col("page_id").asc_nulls_first(), F.col("url").asc_nulls_first(), F.xxhash64("html")]
    ranged = records.repartitionById(shards, shard_of(F.col("page_id").cast("string"), "url")).sortWithinPartitions(*order)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(f"{root}/temporary", recursive=True)
        done, out = [], None

        def close() -> None:
            out.close()
            digest = hashlib.sha256()
            with filesystem.open_input_stream(f"{root}/temporary/{temporary}") as written:
                while block := written.read(1 << 20):
                    digest.update(block)
            done.append((f"pages-{shard:05d}-{len(done):04d}.warc.gz", temporary, count, size, digest.hexdigest()))

        for frame in frames:
            for page_id, url, html, refers_to in zip(frame["page_id"].astype(object), frame["url"], frame["html"], frame["refers_to"].astype(object), strict=True):
                if out is None:
                    temporary, count, size = uuid.uuid4().hex, 0, 0
                    out = filesystem.open_output_stream(f"{root}/temporary/{temporary}", compression=None)
                digest = payload_digest((html or "").encode("utf-8", "replace"))
                known = [None if pd.isna(v) else int(v) for v in (page_id, refers_to)]
                member = gzip.compress(format_record(known[0], url, html, digest, known[1], date), 6, mtime=0)
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= roll_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["file", "temporary", "records", "bytes", "sha256"])

    manifest = stored(ranged.mapInPandas(write, MANIFEST), "warc-manifest")

    def commit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileType

        filesystem, root = _filesystem(folder)
        for frame in frames:
            for name, temporary in zip(frame["file"], frame["temporary"], strict=True):
                source = f"{root}/temporary/{temporary}"
                if filesystem.get_file_info(source).type != FileType.NotFound:
                    filesystem.move(source, f"{root}/{name}")
            yield frame

    return stored(manifest.mapInPandas(commit, MANIFEST).drop("temporary"), "warc-committed")


def read_archive(spark, folder: str, manifest: DataFrame) -> DataFrame:
    """The records of the files that ``manifest`` names, one row each.

    Payload lengths and digests are those of the full payload, also for revisits,
    whose own payload is empty.  A stored payload that does not match its digest fails
    the job.
    """
    folder = folder.rstrip("/")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(folder)
        number = lambda headers, name: int(headers[name]) if headers.get(name) else None
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for frame in frames:
            for name in frame["file"]:
                rows, held = [], 0
                with filesystem.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 20)) as stream:
                    for headers, payload in parse_records(stream):
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: payload of page {headers['X-Page-ID']} does not match its digest")
                        rows.append((number(headers, "X-Page-ID"), headers["WARC-Target-URI"], payload, number(headers, "X-Payload-Length"), digest, headers["WARC-Type"], number(headers, "X-Refers-To-Page-ID")))
                        held += len(payload)
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = manifest.select("file").repartition(max(manifest.count(), 1))
    return files.mapInPandas(read, RECORD)
