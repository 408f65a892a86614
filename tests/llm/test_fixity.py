"""Tests that WARC files are valid and audits report exactly the differing records. All corruption is deliberate."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from ordermill import schemas
from ordermill.literals import create_literal_df
from ordermill.llm.fixity import audit_replica, build_merkle_trees
from ordermill.llm.warc import list_records, build_resource_records, write_archive
from tests.compare import assert_rows_equal
from tests.crashes import simulate_executor_loss
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns
from tests.settings import settings

PAGES = schemas.table(page_id=schemas.BIGINT, url=schemas.TEXT, html=schemas.TEXT)
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)
LENGTH = 1000


def parse_records(data):
    """Yield each record's offset, header fields and content block, using Content-Length to find record boundaries."""
    offset = 0
    while offset < len(data):
        start = data.index(b"\r\n\r\n", offset) + 4
        version, *lines = data[offset : start - 4].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        end = start + int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[end : end + 4] == b"\r\n\r\n"
        yield offset, fields, data[start:end]
        offset = end + 4


def record(number):
    return (
        f"WARC/1.0\r\nWARC-Record-ID: <{number}>\r\n\r\n{prose(number, 300)}".encode()[
            : LENGTH - 4
        ]
        + b"\r\n\r\n"
    )


def build_warc_record(number, block, stated=None):
    header = f"WARC/1.1\r\nWARC-Record-ID: <{number}>\r\nContent-Length: {stated or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def archive(archive_dir, files):
    for name, data in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(data)
    return str(archive_dir)


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_produce_valid_records_with_correct_offsets(
    spark, tmp_path, compress
):
    pages = [(1, "http://a.example/é", "<p>é\r\n\r\n</p>")] * 2 + [
        (None, None, None),
        (2, "x\r\ny", LONG_TEXT),
    ]
    records_df = build_resource_records(
        with_conflicting_columns(create_literal_df(spark, PAGES, pages), "record"),
        CAPTURED_AT,
    )
    write_archive(
        records_df.coalesce(1), f"{tmp_path}/archive", compress, records_per_file=3
    )
    decompress = gzip.decompress if compress else bytes
    files = {
        path.name: decompress(path.read_bytes())
        for path in tmp_path.glob("archive/[0-9]*")
    }
    parsed = [
        (name, *entry) for name, data in files.items() for entry in parse_records(data)
    ]
    expected = [("http://a.example/é", pages[0][2])] * 2 + [
        ("about:blank", ""),
        ("x%0D%0Ay", LONG_TEXT),
    ]
    assert Counter(
        (fields["WARC-Target-URI"], block.decode()) for *_, fields, block in parsed
    ) == Counter(expected)
    assert all(
        fields["WARC-Block-Digest"] == f"sha256:{sha256(block).hexdigest()}"
        for *_, fields, block in parsed
    )
    assert len(files) == 2
    listing_df = list_records(spark, f"{tmp_path}/archive").select(
        "file", "offset", "record_id"
    )
    assert_rows_equal(
        listing_df,
        [
            (name, offset, fields["WARC-Record-ID"])
            for name, offset, fields, _ in parsed
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    large_warc, (a, b, c) = b"".join(map(record, range(700))), map(record, range(3))
    file_pairs = {
        "deep/same 1+%.warc": (large_warc, large_warc),
        "flipped.warc": (
            large_warc,
            large_warc[:600_500] + b"\xff" + large_warc[600_501:],
        ),
        "lost.warc": (a + b + c, a + c),
        "grown.warc": (a + b + c, a + b"!" + b + c),
        "appended.warc": (a, a + b),
        "trailing.warc": (a, a + b"WARC/1."),
    }
    primary_dir = archive(
        tmp_path / "one",
        {name: pair[0] for name, pair in file_pairs.items()}
        | {"gone.warc": a, "x.txt": a},
    )
    replica_dir = archive(
        tmp_path / "two" / "b",
        {name: pair[1] for name, pair in file_pairs.items()} | {"new.warc": b"junk"},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100003"}):
        primary_trees_df = build_merkle_trees(spark, primary_dir)
    audit_df = audit_replica(primary_trees_df, build_merkle_trees(spark, replica_dir))
    simulate_executor_loss(spark)
    assert_rows_equal(
        audit_df.select("file", "offset", "record_id", "status"),
        [
            *(
                (name, None, None, "intact" if "same" in name else "damaged")
                for name in file_pairs
            ),
            ("gone.warc", None, None, "missing"),
            ("new.warc", None, None, "unexpected"),
            ("flipped.warc", 600 * LENGTH, "<600>", "altered"),
            ("lost.warc", LENGTH, "<1>", "missing"),
            ("lost.warc", 2 * LENGTH, "<2>", "moved"),
            ("grown.warc", 0, "<0>", "altered"),
            ("grown.warc", LENGTH, "<1>", "moved"),
            ("grown.warc", 2 * LENGTH, "<2>", "moved"),
            ("appended.warc", LENGTH, "<1>", "unexpected"),
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_record_boundaries_with_nested_archive_and_invalid_content_length(
    spark, tmp_path
):
    record_with_markers = build_warc_record(
        "quoting", b"\xff WARC/1.1 replaced WARC/1.0"
    )
    records = {
        "quoting": record_with_markers,
        "too long": build_warc_record("too long", b"short", stated=40),
        "absurd": build_warc_record("absurd", b"short", stated=2**63 - 1),
        "nesting": build_warc_record(
            "nesting", record_with_markers + build_warc_record("inner", b"original")
        ),
    }
    data = b"".join(records.values())
    primary_dir = archive(
        tmp_path / "one", {"a.warc": data, "b.warc": records["too long"]}
    )
    replica_dir = archive(
        tmp_path / "two", {"a.warc": data.replace(b"original", b"tampered")}
    )
    primary_trees_df = build_merkle_trees(spark, primary_dir)
    expected = [
        ("a.warc", data.index(raw), len(raw), f"<{name}>")
        for name, raw in records.items()
    ]
    leaves_df = primary_trees_df.filter("level = 0").select(
        "file", "node", "length", "record_id"
    )
    assert_rows_equal(
        leaves_df, [*expected, ("b.warc", 0, len(records["too long"]), "<too long>")]
    )
    findings_df = audit_replica(
        primary_trees_df, build_merkle_trees(spark, replica_dir)
    ).dropna(subset="offset")
    assert_rows_equal(
        findings_df.select("record_id", "status"), [("<nesting>", "altered")]
    )


def test_audit_reports_missing_tail_of_truncated_gzip_and_skips_matching_subtrees(
    spark, tmp_path
):
    compressed = gzip.compress(b"".join(map(record, range(1000))))
    primary_trees_df = build_merkle_trees(
        spark, archive(tmp_path / "one", {"a.warc.gz": compressed})
    )
    replica_trees_df = build_merkle_trees(
        spark,
        archive(
            tmp_path / "two", {"a.warc.gz": compressed[: len(compressed) * 9 // 10]}
        ),
    )
    pruned_trees_df = replica_trees_df.filter(
        (col("level") > 0) | (col("node") > 500 * LENGTH)
    )
    statuses = dict(
        audit_replica(primary_trees_df, pruned_trees_df)
        .select("offset", "status")
        .collect()
    )
    assert statuses.pop(None) == "damaged" and min(statuses) > 800 * LENGTH
    assert statuses == dict.fromkeys(
        range(min(statuses), 1000 * LENGTH, LENGTH), "missing"
    )


def test_empty_archive_has_no_audit_findings(spark, tmp_path):
    write_archive(
        build_resource_records(create_literal_df(spark, PAGES), CAPTURED_AT),
        f"{tmp_path}/archive",
    )
    trees_df = build_merkle_trees(spark, f"{tmp_path}/archive")
    assert audit_replica(trees_df, trees_df).isEmpty()
