"""Write pages to WARC archives, deduplicated with revisit records, and read the archives back.

Executors stream the files directly, so memory usage depends on record size rather than archive size. Each task attempt
writes to unique file names, and a manifest committed by Spark lists the files from successful attempts.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotatlas.llm import warc_format
from lotatlas.llm.corpus import join_with_auto_broadcast, deduplicate_by_key
from lotatlas.llm.salting import salted_join
from lotatlas.llm.words import blocks
from lotatlas.sources.files import HadoopFileSystem
from lotatlas.workspace import save, scratch, get_shuffle_partitions, spread, stage

_MANIFEST_FILE = "manifest.parquet"
_BATCH_BYTES = 4 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["url_key", "timestamp", "url", "record_type", "record_id", "refers_to"],
            pa.string(),
        ),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def page_id_of(record_id_col: str) -> Column:
    """Extract the page ID from a column of record IDs generated by `write_archives`."""
    return F.regexp_extract(record_id_col, r":(-?\d+)>$", 1).try_cast("bigint")


def _encode_page_record(crawl: str, page: dict) -> bytes:
    headers = {
        "WARC-Record-ID": f"<urn:page:{crawl}:{page['page_id']}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": warc_format.target_uri(page["url"]),
    }
    if original := page["original"]:
        headers["WARC-Refers-To"] = f"<urn:page:{crawl}:{original['page_id']}>"
        headers["WARC-Refers-To-Date"] = original["date"]
        headers["WARC-Refers-To-Target-URI"] = warc_format.target_uri(original["url"])
    return warc_format.encode_capture(headers, page["payload"], bool(original))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _write_partition(
    folder: str, crawl: str, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = _resolve_filesystem(folder)
    fs.create_dir(output_dir)
    context = TaskContext.get()
    records = (
        _encode_page_record(crawl, page)
        for chunk in blocks(batches, "payload")
        for page in chunk.to_pylist()
    )
    for file_index, first_record in zip(count(), records):
        filename = f"{crawl}-{context.partitionId():05}-{context.taskAttemptId()}-{file_index:03}.warc.gz"
        with fs.open_output_stream(
            f"{output_dir}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            bytes_written = archive.write(first_record)
            while bytes_written < max_bytes and (record := next(records, None)):
                bytes_written += archive.write(record)
        yield pa.record_batch({"name": [filename], "size": [bytes_written]})


def write_archives(
    pages_df: DataFrame,
    folder: str,
    crawl: str = "crawl",
    crawled_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to `folder`, which must not have a manifest yet.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` is written
    as the response and the others as revisit records. Null `html` becomes an empty payload. The record date comes
    from the optional `fetched_at` column (UTC), falling back to `crawled_at`. Rows with a null `page_id` are dropped,
    and the rest are deduplicated by `page_id`.
    """
    spark = pages_df.sparkSession
    fetched_at = (
        F.col("fetched_at") if "fetched_at" in pages_df.columns else F.lit(None)
    )
    timestamp = F.coalesce(
        fetched_at.cast("string"), F.lit(f"{crawled_at:%Y-%m-%d %H:%M:%S}")
    )
    date = F.concat(
        F.substring(timestamp, 1, 10),
        F.lit("T"),
        F.substring(timestamp, 12, 8),
        F.lit("Z"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages_df.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        date.alias("date"),
        payload.alias("payload"),
    )
    df = spread(deduplicate_by_key(df, "page_id", "payload"))
    with scratch(spark):
        eligible_df = df.where(F.length("payload") >= min_revisit_bytes)
        # Compare payloads by SHA-256, since SHA-1 collisions can be forged.
        digests_df = stage(
            eligible_df.withColumn("payload", F.sha2("payload", 256)), "payload-digests"
        )
        originals_df = digests_df.groupBy("payload").agg(
            F.max(F.struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("count"),
        )
        originals_df = stage(originals_df.where("count > 1"), "originals")
        duplicates_df = salted_join(
            digests_df, originals_df, "payload", "page_id", counts=originals_df
        )
        revisits_df = stage(
            duplicates_df.where("page_id <> original.page_id").select(
                "page_id", "original"
            ),
            "revisits",
        )
        records_df = join_with_auto_broadcast(
            df, revisits_df, key="page_id", extra_bytes=F.length(F.to_json("original"))
        )
        write_fn = partial(
            _write_partition,
            HadoopFileSystem(spark).absolute(folder),
            quote(crawl, safe=""),
            max_archive_bytes,
        )
        save(
            records_df.mapInArrow(write_fn, "name string, size bigint"),
            f"{folder}/{_MANIFEST_FILE}",
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each archive that `write_archives` committed to `folder`."""
    path = F.concat(F.lit(f"{HadoopFileSystem(spark).absolute(folder)}/"), "name")
    return spark.read.parquet(f"{folder}/{_MANIFEST_FILE}").select(path.alias("path"))


def _parse_capture_metadata(warc_headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = warc_format.split_headers(block)
    declared_digest = warc_headers.get("warc-payload-digest", "")
    if warc_headers["warc-type"] == "revisit":
        digest = declared_digest.removeprefix("sha1:")
        size = http_headers.get("content-length", "")
        payload = None
        size = int(size) if size.isdecimal() else None
    else:
        digest = warc_format.payload_digest(payload)
        size = len(payload)
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise ValueError(
                f"The payload of {warc_headers['warc-record-id']} does not have its stated digest."
            )
    return {
        "url_key": warc_format.url_key(warc_headers["warc-target-uri"]),
        "timestamp": "".join(filter(str.isdigit, warc_headers["warc-date"]))[:14],
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "record_id": warc_headers["warc-record-id"],
        "refers_to": warc_headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, file_path = _resolve_filesystem(path)
        with fs.open_input_stream(
            file_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for offset, length, headers, block in warc_format.decode_records(archive):
                if headers["warc-type"] in ("response", "revisit"):
                    location = {
                        "archive": path.rpartition("/")[2],
                        "offset": offset,
                        "length": length,
                    }
                    rows.append(_parse_capture_metadata(headers, block) | location)
                    buffered_bytes += length + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_captures(archives_df: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return one row per response or revisit record in `archives_df` (`path`), with its archive, offset and length.

    For a response, the digest and size are computed from the payload. For a revisit, they are read from the headers
    and `payload` is null. Other record types are skipped. A corrupt record fails the job.
    """
    schema = (
        _RECORDS_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _RECORDS_SCHEMA
    )
    num_partitions = max(
        1, min(archives_df.count(), get_shuffle_partitions(archives_df.sparkSession))
    )
    return (
        archives_df.select("path")
        .repartition(num_partitions)
        .mapInArrow(partial(_read_partition, schema), from_arrow_schema(schema))
    )
