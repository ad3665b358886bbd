"""Write pages to WARC archives as captures, and reassemble captures from WARC records.

A capture is a response (or a revisit in its place) together with its request and metadata. These are separate
records that may appear in any order and in different files. They are linked by ``WARC-Concurrent-To``, and the
direction of the link varies between crawlers.
"""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    get,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from sector_signals.llm.columns import null_to_empty
from sector_signals.llm.documents import skew_join
from sector_signals.llm.warc_records import LINE_END, serialize_record, write_records
from sector_signals.scaling.joins import Lookup
from sector_signals.sources.scratch import frees_scratch, materialize, scratch_scope

CAPTURE_TYPES = ("response", "revisit", "resource")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_captures(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    captures_per_file: int = 10_000,
    compression_level: int = 1,
) -> None:
    """Write each page (``page_id``, ``url``, ``html``) to a new folder as request, response and metadata records.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    stored and the others become revisits of it. Null IDs sort lowest, ties go to the largest URL, and each duplicate
    row gets its own capture. Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace
    and control characters in URLs are replaced with ``%20``. The metadata record contains the ``page-id``.
    """
    uri = regexp_replace(
        coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    ).alias("uri")
    payload = null_to_empty("html").cast("binary")
    page = struct("page_id", uri, sha1(payload).alias("digest")).alias("page")
    rows = pages.select(page, payload.alias("payload")).withColumn(
        "digest", col("page.digest")
    )
    with scratch_scope():
        duplicates = rows.filter(length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        duplicates = duplicates.agg(
            F.max("page").alias("original"), count("*").alias("pages")
        ).filter("pages > 1")
        counted = rows.groupBy("page", "digest").agg(
            first("payload").alias("payload"), count("*").alias("copies")
        )
        joined = Lookup(duplicates).join(counted, ["digest"], "left")
        captures = joined.withColumn("copy", explode(sequence(lit(1), "copies")))
        warc_date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        capture_records = captures.select(
            _build_capture_records(warc_date).alias("records")
        )
        write_records(capture_records, folder, captures_per_file, compression_level)


@frees_scratch
def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests``, ``metadata`` and ``others``.

    The record columns hold rows from ``read_records``. Each record is assigned to the capture with the shortest path
    of concurrent-to links, in either direction; ties go to the smallest ID. A record linked to no capture is kept as
    its own row with a null response, so nothing is lost. Identical records are deduplicated.
    """
    is_capture = col("record.record_type").isin(*CAPTURE_TYPES)
    record_id = coalesce("record_id", sha2(to_json(struct("*")), 256))
    ids = array_prepend(array_compact(coalesce("concurrent_to", array())), record_id)
    rows = materialize(
        records.select(
            record_id.alias("record_id"), ids.alias("ids"), struct("*").alias("record")
        )
    )
    frontier = rows.filter(is_capture).withColumn("capture_id", col("record_id"))
    assigned = [frontier]
    pending = rows.filter(~is_capture.eqNullSafe(True))
    while not pending.isEmpty() and not frontier.isEmpty():
        joined = materialize(_attach_capture_ids(pending, frontier))
        frontier = joined.filter("capture_id IS NOT NULL")
        pending = joined.filter("capture_id IS NULL").drop("capture_id")
        assigned.append(frontier)
    assigned.append(pending.withColumn("capture_id", col("record_id")))

    def collect_records(condition: Column) -> Column:
        return array_distinct(sort_array(collect_list(when(condition, col("record")))))

    record_type = null_to_empty("record.record_type")
    return (
        reduce(DataFrame.unionByName, assigned)
        .groupBy("capture_id")
        .agg(
            get(collect_records(is_capture), 0).alias("response"),
            collect_records(record_type == "request").alias("requests"),
            collect_records(record_type == "metadata").alias("metadata"),
            collect_records(
                ~record_type.isin("request", "metadata", *CAPTURE_TYPES)
            ).alias("others"),
        )
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original`` to each revisit: the ``response`` and ``metadata`` of the referenced capture, if it exists."""
    target = col("response.refers_to")
    originals = captures.select(
        col("capture_id").alias("target"),
        struct("response", "metadata").alias("original"),
    )
    revisits = skew_join(
        captures.filter(target.isNotNull()).withColumn("target", target),
        originals,
        ["target"],
        "left",
    )
    return captures.filter(target.isNull()).unionByName(
        revisits.drop("target"), allowMissingColumns=True
    )


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records, or null."""
    fields = array_join(metadata["head"], LINE_END)
    return nullif(regexp_extract(fields, rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1), lit(""))


def _attach_capture_ids(pending: DataFrame, frontier: DataFrame) -> DataFrame:
    """Add to each pending record the ``capture_id`` of a frontier record that shares an ID with it, or null."""
    # Prefer the record that owns an ID over one that only references it.
    rank = struct((col("id") != col("record_id")).alias("named"), "capture_id")
    candidates = (
        frontier.withColumn("id", explode("ids"))
        .groupBy("id")
        .agg(F.min(rank).alias("claim"))
    )
    matches = skew_join(
        pending.select("record_id", explode("ids").alias("id")), candidates, ["id"]
    )
    best_matches = matches.groupBy("record_id").agg(
        F.min("claim")["capture_id"].alias("capture_id")
    )
    return pending.join(best_matches, "record_id", "left")


def _build_capture_records(warc_date: str) -> Column:
    """Build an array of a capture's serialized request, response (or revisit) and metadata records."""
    page = col("page")
    copy_number = col("copy")
    original = col("original")
    uri = col("page.uri")
    is_revisit = original.isNotNull() & ((page != original) | (copy_number > 1))
    response_id = _record_id(page, copy_number, 0)

    def build_headers(
        record_type: Column | str, record_id: Column, content_type: str
    ) -> dict[str, Column | str]:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "Content-Type": content_type,
        }
        return headers | {"WARC-Date": warc_date, "WARC-Target-URI": uri}

    def encode_lines(*lines: Column) -> Column:
        return concat_ws(LINE_END, *lines, lit("")).cast("binary")

    static_lines = [
        lit("HTTP/1.1 200 OK"),
        lit("Content-Type: text/html; charset=utf-8"),
    ]
    http_head = encode_lines(
        *static_lines, concat(lit("Content-Length: "), length("payload")), lit("")
    )
    response_type = when(is_revisit, "revisit").otherwise("response")
    response = build_headers(
        response_type, response_id, "application/http; msgtype=response"
    ) | {
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, lit(1), 0)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["uri"]),
    }
    link = {"WARC-Concurrent-To": response_id}
    request = (
        build_headers(
            "request",
            _record_id(page, copy_number, 1),
            "application/http; msgtype=request",
        )
        | link
    )
    metadata = (
        build_headers(
            "metadata", _record_id(page, copy_number, 2), "application/warc-fields"
        )
        | link
    )
    host = concat(lit("Host: "), regexp_extract(uri, r"://(?:[^/?#@]*@)?([^/?#]*)", 1))
    return array(
        serialize_record(
            request,
            encode_lines(concat(lit("GET "), uri, lit(" HTTP/1.1")), host, lit("")),
        ),
        serialize_record(
            response,
            when(is_revisit, http_head).otherwise(concat(http_head, "payload")),
        ),
        serialize_record(
            metadata, encode_lines(concat(lit("page-id: "), page["page_id"]))
        ),
    )


def _record_id(page: Column, copy_number: Column, record_index: int) -> Column:
    """Derive a deterministic UUID, so revisits can reference their originals and retries write the same IDs."""
    digest = md5(
        concat_ws(" ", page["digest"], page["uri"], copy_number, page["page_id"])
    )
    return regexp_replace(
        digest,
        "(.{8})(.{4}).(...).(...)(.{11}).",
        f"<urn:uuid:$1-$2-8$3-8$4-$5\\{record_index}>",
    )
