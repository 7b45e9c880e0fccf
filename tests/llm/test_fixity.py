"""Tests for the WARC scanner and the Merkle tree audit, using synthetic records and simulated corruption."""

import base64
import gzip
import hashlib
import io
import itertools
import random

import pytest

from shelfpulse.llm.fixity import TreeShape, audit_replicas, build_trees, suspect_leaves
from shelfpulse.llm.warc import iter_file_spans

SMALL_TREE_SHAPE = TreeShape(range_bytes=1_024, fan_out=4, levels=4)


def record(record_id, body=None, digest_of=None, zipped=False):
    body = f"<p>page {record_id}</p>".encode() * 9 if body is None else body
    digest = base64.b32encode(
        hashlib.sha1(body if digest_of is None else digest_of).digest()
    ).decode()
    id_headers = (
        ""
        if record_id is None
        else f"WARC-Record-ID: <urn:n:{record_id}>\r\nWARC-Target-URI: http://x.test/{record_id}\r\n"
    )
    header = f"WARC/1.0\r\n{id_headers}WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(body)}\r\n\r\n"
    serialized = header.encode() + body + b"\r\n\r\n"
    return gzip.compress(serialized, mtime=0) if zipped else serialized


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def write_replicas(tmp_path, **replicas):
    for replica, files in replicas.items():
        (tmp_path / f"{replica} 100%").mkdir()
        for name, records in files.items():
            path = tmp_path / f"{replica} 100%" / name
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(b"".join(records))
    return {replica: str(tmp_path / f"{replica} 100%") for replica in replicas}


@pytest.mark.parametrize("zipped", [False, True])
def test_corrupt_record_leaves_other_records_readable(zipped):
    rng = random.Random(1)
    bodies = [
        b"",
        b"WARC/1.0\r\n\r\n\x1f\x8b\x08",
        rng.randbytes(200_000),
        bytes(3_000_000),
        b"last",
    ]
    records = [record(index, body, zipped=zipped) for index, body in enumerate(bodies)]
    content = b"".join(records)
    offsets = [0, *itertools.accumulate(map(len, records))]
    for corrupt_index in [None, *rng.choices(range(len(records)), k=60)]:
        corrupted = (
            content
            if corrupt_index is None
            else flip_bit(
                content,
                offsets[corrupt_index]
                + rng.randrange(len(records[corrupt_index][:300])),
            )
        )
        spans = list(iter_file_spans(io.BytesIO(corrupted), len(corrupted)))
        assert [0, *(span.offset + span.length for span in spans)] == [
            *(span.offset for span in spans),
            len(corrupted),
        ]
        intact_offsets = {
            offset
            for index, offset in enumerate(offsets[:-1])
            if index != corrupt_index
        }
        assert {span.offset for span in spans if span.intact} >= intact_offsets


def test_audit_locates_each_corruption_type(spark, tmp_path):
    plain = [record(n) for n in range(6)]
    zipped = [record(n, zipped=True) for n in range(6)]
    edge_cases = [record(None), record(None, b""), record(7), record(7)]
    baseline = {
        "a.warc": plain,
        "b b/é.warc.gz": zipped,
        "c.warc": plain,
        "d.warc": plain,
        "e.warc": plain[:1],
    }
    baseline |= {
        "odd.warc": edge_cases,
        "rotten.warc": [record(0, b"after", digest_of=b"before")],
    }
    first = baseline | {
        "a.warc": [*plain[:2], record(2, b"<p>page X</p>" * 9), *plain[3:]],
        "e.warc": [],
    }
    second = baseline | {
        "b b/é.warc.gz": [*zipped[:3], flip_bit(zipped[3], 60), *zipped[4:]]
    }
    third = baseline | {
        "c.warc": [*plain[:5], plain[5][:99]],
        "d.warc": [*plain[:4], plain[5]],
    }
    report = audit_replicas(
        build_trees(
            spark,
            write_replicas(tmp_path, first=first, second=second, third=third),
            SMALL_TREE_SHAPE,
        )
    ).collect()

    record_size = len(plain[0])
    zipped_offset = sum(map(len, zipped[:3]))
    findings = {
        (r.file, r.replica, r.finding, r.offset, r.record_id, r.repair_from)
        for r in report
    }
    assert {finding for finding in findings if finding[2] != "intact"} == {
        ("a.warc", "first", "altered", 2 * record_size, "<urn:n:2>", "second"),
        ("b b/é.warc.gz", "second", "unreadable", zipped_offset, None, None),
        ("b b/é.warc.gz", "second", "missing", zipped_offset, "<urn:n:3>", "first"),
        ("c.warc", "third", "unreadable", 5 * record_size, None, None),
        ("c.warc", "third", "missing", 5 * record_size, "<urn:n:5>", "first"),
        ("d.warc", "third", "missing", 4 * record_size, "<urn:n:4>", "first"),
        ("d.warc", "third", "moved", 4 * record_size, "<urn:n:5>", "first"),
        ("e.warc", "first", "missing", 0, "<urn:n:0>", "second"),
        *(
            ("rotten.warc", replica, "altered", 0, "<urn:n:0>", None)
            for replica in ("first", "second", "third")
        ),
    }
    roots = {(row.file, row.replica): row.root for row in report}
    assert len(roots) == 3 * len(baseline) and roots["e.warc", "first"] is None
    assert (
        roots["a.warc", "first"]
        != roots["a.warc", "second"]
        == roots["a.warc", "third"]
    )


def test_audit_traverses_only_mismatched_branch(spark, tmp_path):
    records = [record(record_id) for record_id in range(1_000, 3_000)]
    corrupted = [
        *records[:1_234],
        flip_bit(records[1_234], len(records[0]) - 9),
        *records[1_235:],
    ]
    trees = build_trees(
        spark,
        write_replicas(tmp_path, bad={"x.warc": corrupted}, good={"x.warc": records}),
        SMALL_TREE_SHAPE,
    )
    offset = 1_234 * len(records[0])
    assert {
        row.offset // SMALL_TREE_SHAPE.range_bytes
        for row in suspect_leaves(trees).collect()
    } == {offset // SMALL_TREE_SHAPE.range_bytes}
    report_df = audit_replicas(trees).select(
        "replica", "finding", "offset", "repair_from"
    )
    assert sorted(report_df.collect()) == [
        ("bad", "altered", offset, "good"),
        ("good", "intact", None, None),
    ]


def test_empty_replicas_produce_empty_report(spark, tmp_path):
    assert audit_replicas(
        build_trees(spark, write_replicas(tmp_path, first={}, second={}))
    ).isEmpty()
