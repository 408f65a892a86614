"""Write web pages as WARC files (ISO 28500), and list the records of WARC files with their offsets and digests."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    transform,
    try_add,
    unhex,
    url_decode,
    when,
)

from ordermill import filesystem
from ordermill.operators.ordering import (
    max_preceding,
    sum_preceding,
    with_running_aggregates,
)
from ordermill.scratch import materialize

RECORD_START = "WARC/1."
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 50_000

_RECORD_COLUMNS = [
    "file",
    "stored_bytes",
    "offset",
    "length",
    "digest",
    "record_id",
    "target_uri",
]
_PART_NAME = re.compile(r"part-(?P<task>\d+)-.*c(?P<file>\d+)\.txt(?P<suffix>\.gz)?$")


def build_resource_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Add a ``record`` column with the WARC record for ``page_id``, ``url`` and ``html``, without its terminator.

    Null HTML becomes an empty content block, a null URL becomes ``about:blank``, and line breaks in a URL are
    percent-encoded. The record id is a name-based UUID of the three values, so duplicate rows give identical records.
    """
    content = coalesce("html", lit(""))
    digest = sha2(content, 256)
    url = replace(coalesce("url", lit("about:blank")), lit("\r"), lit("%0D"))
    url = replace(url, lit("\n"), lit("%0A"))
    id_hash = md5(concat_ws(" ", "page_id", url, digest))
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Block-Digest": concat(lit("sha256:"), digest),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(content),
    }
    header = [concat(lit(f"{field}: "), value) for field, value in fields.items()]
    return pages.withColumn(
        "record", concat_ws("\r\n", lit(f"{RECORD_START}1"), *header, lit(""), content)
    )


def write_archive(
    records: DataFrame,
    output_dir: str,
    compress: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the ``record`` column to WARC files in a new directory, named by partition and file number.

    Each compressed file is a single gzip stream, so its record offsets refer to the decompressed bytes.
    """
    spark = records.sparkSession
    options = {
        "lineSep": RECORD_END,
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.select("record").write.options(**options).text(
        output_dir, compression="gzip" if compress else "none"
    )
    for part_file in filesystem.glob(spark, output_dir, "part-*"):
        part = _PART_NAME.search(part_file.rpartition("/")[2]).groupdict("")
        file_system, path = filesystem.hadoop_path(spark, part_file)
        _, target = filesystem.hadoop_path(
            spark, f"{output_dir}/{part['task']}-{part['file']}.warc{part['suffix']}"
        )
        if not file_system.rename(path, target):
            raise OSError(f"Could not rename {part_file}")


def list_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the records of all ``.warc`` and ``.warc.gz`` files, assigning every byte to one record.

    Each row has the ``file`` path relative to ``input_dir``, that file's ``stored_bytes``, and the record's ``offset``,
    ``length``, SHA-256 ``digest``, ``record_id`` and ``target_uri``.

    A record runs from one ``WARC/1.`` marker to the next, unless its declared length ends exactly at a later marker or
    at the end of the file. A content block can therefore contain the marker, or even a whole archive, while a corrupt
    length doesn't hide the records after it. Bytes before the first marker form a record without an id. A corrupt
    compressed file is read up to the point of failure. Large uncompressed files are split across tasks.
    """
    options = {
        "pathGlobFilter": "*.{warc,warc.gz}",
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
    }
    depth = filesystem.hadoop_path(spark, filesystem.qualify_path(spark, input_dir))[
        1
    ].depth()
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    header = substring_index("value", RECORD_END, 1)
    marker_length = len(RECORD_START)
    overhead_bytes = octet_length(header) + marker_length + 2 * len(RECORD_END)
    fragments = spark.read.options(**options, lineSep=RECORD_START).text(input_dir)
    fragments = fragments.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file"),
        col("_metadata.file_size").alias("stored_bytes"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        (octet_length("value").cast("long") + marker_length).alias("length"),
        try_add(
            _extract_header_field(header, "Content-Length").try_cast("long"),
            overhead_bytes,
        ).alias("stated_length"),
        unhex(sha2("value", 256)).alias("digest"),
        _extract_header_field(header, "WARC-Record-ID").alias("record_id"),
        _extract_header_field(header, "WARC-Target-URI").alias("target_uri"),
    )
    preceding_bytes = sum_preceding(col("length"), within=["file"])
    fragments = materialize(fragments)
    with_totals = with_running_aggregates(
        fragments, ["file", "block", "position"], before=preceding_bytes
    )
    # The reader strips the markers. Each belongs to the fragment after it, so a file's first fragment has none.
    length = col("length") - when(col("before") == 0, marker_length).otherwise(0)
    with_offsets = with_totals.withColumns(
        {"offset": greatest(col("before") - marker_length, lit(0)), "length": length}
    )
    with_offsets = with_offsets.filter(col("length") > 0)
    all_complete = fragments.filter(col("stated_length") > col("length")).isEmpty()
    return (
        with_offsets
        if all_complete
        else _merge_record_fragments(materialize(with_offsets))
    ).select(_RECORD_COLUMNS)


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into the earlier fragment whose declared length covers them, hashing their digests in order."""
    offset = col("offset")
    declared_end = when(
        col("stated_length") > col("length"), try_add(offset, "stated_length")
    )
    fragment_ends = fragments.select("file", (offset + col("length")).alias("end"))
    record_spans = (
        fragments.select("file", "offset", declared_end.alias("end"))
        .dropna()
        .join(fragment_ends, ["file", "end"], "left_semi")
    )
    span = when(isnotnull("end"), struct("file", "end", (-offset).alias("earliness")))
    with_spans = with_running_aggregates(
        fragments.join(record_spans, ["file", "offset"], "left"),
        ["file", "offset"],
        widest=max_preceding(span),
    )
    is_continuation = (col("widest.file") == col("file")) & (col("widest.end") > offset)
    record_start = when(is_continuation, -col("widest.earliness")).otherwise(offset)
    digests = sort_array(collect_list(struct("offset", "digest")))["digest"]
    combined_digest = unhex(sha2(array_join(transform(digests, F.hex), " "), 256))
    return with_spans.groupBy("file", "stored_bytes", record_start.alias("start")).agg(
        F.min(offset).alias("offset"),
        F.sum("length").alias("length"),
        when(count("*") > 1, combined_digest).otherwise(digests[0]).alias("digest"),
        *(min_by(name, offset).alias(name) for name in ("record_id", "target_uri")),
    )


def _extract_header_field(header: Column, name: str) -> Column:
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )
