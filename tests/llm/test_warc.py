"""Tests for WARC I/O and fixity auditing, using synthetic pages and simulated corruption."""

from __future__ import annotations

import gzip
import hashlib
import re
import shutil
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from orderlake.llm.fixity import MerkleForest, audit_archives, compare_replicas
from orderlake.llm.warc import scan_warc, write_warc
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

NOW = datetime(2026, 3, 31, tzinfo=UTC)
RANGE_BITS = (11, 13)
FILES = [f"pages-{i:06}.warc.gz" for i in range(6)]


def make_pages_df(spark, rows, n_files: int):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.repartitionById(n_files, col("page_id").cast("int"))


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    """Return a directory of six WARC files, its Merkle forest, and each file's sorted records."""
    base_dir = tmp_path_factory.mktemp("archives")
    rows = [
        (n, f"https://example.org/{n}", f"<p>{generate_text(n, 150)}</p>")
        for n in range(240)
    ]
    write_warc(make_pages_df(spark, rows, len(FILES)), str(base_dir / "primary"), NOW)
    forest = MerkleForest(spark, str(base_dir / "forest"), RANGE_BITS).build(
        str(base_dir / "primary")
    )
    records = sorted(forest.records().collect())
    return (
        base_dir / "primary",
        forest,
        [[r for r in records if r.file == name] for name in FILES],
    )


def test_edge_case_pages_round_trip_through_standard_gzip_reader(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n", generate_text(1, 200_000)]
    rows = [(n, f"https://example.org/é/{n}", html) for n, html in enumerate(texts)]
    rows += [rows[4], (None, None, "x"), (77, "https://example.org/a\r\nb: c", "y")]
    pages_df = make_pages_df(spark, rows, 2).withColumns(
        {"record": lit(1), "file": lit(2)}
    )
    archive_dir = tmp_path / "an archive 100%"
    written_files = write_warc(pages_df, str(archive_dir), NOW).collect()
    assert {row.file: row.bytes for row in written_files} == {
        path.name: path.stat().st_size for path in archive_dir.iterdir()
    }

    blocks = []
    records = scan_warc(spark, str(archive_dir)).collect()
    for record in records:
        gzip_member = (archive_dir / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        content_length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            record.digest == hashlib.sha256(gzip_member).digest()
            and body[content_length:] == b"\r\n\r\n"
        )
        blocks.append(body[:content_length].decode())
    assert Counter(blocks) == Counter(html or "" for *_, html in rows)
    assert {"about:blank", "https://example.org/a%0D%0Ab: c"} < {
        record.url for record in records
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir), NOW)


def test_locates_each_type_of_replica_fault(spark, tmp_path, primary):
    primary_dir, forest, records = primary
    replica_dir = tmp_path / "replica"
    replica_dir.mkdir()
    contents = [bytearray((primary_dir / name).read_bytes()) for name in FILES]
    unexpected_record = gzip.compress(
        b"WARC/1.1\r\nWARC-Record-ID: <urn:made-up>\r\n\r\n\r\n\r\n"
    )

    contents[1][records[1][0].offset] ^= 1
    contents[1][records[1][20].offset + 300] ^= 1
    contents[1][records[1][30].offset + 4] ^= 1
    del contents[2][records[2][-2].offset + 9 :]
    del contents[3][records[3][-3].offset : records[3][-2].offset]
    contents[4] += unexpected_record
    for name, data in zip(FILES[:5], contents):
        (replica_dir / name).write_bytes(data)

    replica_forest = MerkleForest(spark, str(tmp_path / "forest"), RANGE_BITS).build(
        str(replica_dir)
    )
    findings = compare_replicas(forest, replica_forest).collect()
    expected = [
        (FILES[0], "intact", None),
        *((FILES[1], "corrupt", records[1][i].record_id) for i in (0, 20)),
        (FILES[1], "altered", records[1][30].record_id),
        (FILES[2], "corrupt", records[2][-2].record_id),
        (FILES[2], "missing", records[2][-1].record_id),
        (FILES[3], "missing", records[3][-3].record_id),
        *((FILES[3], "moved", record.record_id) for record in records[3][-2:]),
        (FILES[4], "unexpected", "<urn:made-up>"),
        *((FILES[5], "missing", record.record_id) for record in records[5]),
    ]
    assert Counter(
        (row.file, row.finding, row.record_id) for row in findings
    ) == Counter(expected)
    assert all(
        (row.primary_root == row.replica_root) == (row.finding == "intact")
        for row in findings
    )
    scanned_bytes = dict(
        replica_forest.records().groupBy("file").sum("length").collect()
    )
    assert scanned_bytes == {name: len(data) for name, data in zip(FILES[:5], contents)}
    split_scan_df = scan_warc(spark, str(replica_dir), split_bytes=500)
    assert sorted(split_scan_df.collect()) == sorted(replica_forest.records().collect())


def test_primary_corruption_is_not_attributed_to_replica(spark, tmp_path, primary):
    source_dir, _, records = primary
    archive_dirs = [tmp_path / "primary", tmp_path / "replica"]
    for archive_dir, corrupt_indices in zip(archive_dirs, ([3, 25], [25])):
        content = bytearray((source_dir / FILES[0]).read_bytes())
        for i in corrupt_indices:
            content[records[0][i].offset + 100] ^= 1
        archive_dir.mkdir()
        (archive_dir / FILES[0]).write_bytes(content)
        (archive_dir / FILES[1]).write_bytes((source_dir / FILES[1]).read_bytes()[:-1])

    findings_df = audit_archives(spark, *map(str, archive_dirs)).select(
        "file", "offset", "finding"
    )
    assert sorted(findings_df.collect()) == [
        (FILES[0], records[0][3].offset, "primary_corrupt"),
        (FILES[0], records[0][25].offset, "both_corrupt"),
        (FILES[1], records[1][-1].offset, "both_corrupt"),
    ]


def test_audits_uncompressed_files(spark, tmp_path, primary):
    source_dir, _, records = primary
    content = bytearray(gzip.decompress((source_dir / FILES[0]).read_bytes()))
    primary_dir = tmp_path / "primary"
    replica_dir = tmp_path / "replica"
    primary_dir.mkdir()
    (primary_dir / "pages.warc").write_bytes(content)
    uncompressed_records = sorted(scan_warc(spark, str(primary_dir)).collect())
    assert [row.record_id for row in uncompressed_records] == [
        row.record_id for row in records[0]
    ]
    for row in uncompressed_records:
        assert (
            row.digest == hashlib.sha256(content[row.offset :][: row.length]).digest()
        )

    content[uncompressed_records[2].offset] ^= 1
    content[uncompressed_records[11].offset - 20] ^= 1
    content[
        content.index(b"Content-Length: ", uncompressed_records[20].offset) + 17
    ] ^= 1
    replica_dir.mkdir()
    (replica_dir / "pages.warc").write_bytes(content[:-1])
    findings_df = audit_archives(spark, str(primary_dir), str(replica_dir)).select(
        "offset", "finding"
    )
    expected = {2: "corrupt", 10: "altered", 20: "corrupt", -1: "corrupt"}
    assert dict(findings_df.collect()) == {
        uncompressed_records[i].offset: finding for i, finding in expected.items()
    }
    unsplit_records, split_records = (
        scan_warc(spark, str(replica_dir), size).collect() for size in (1 << 20, 500)
    )
    assert sorted(split_records) == sorted(unsplit_records)
    assert sum(row.length for row in unsplit_records) == len(content) - 1


def test_merkle_root_matches_reference(primary):
    _, forest, records = primary
    nodes = {record.offset: bytes(record.digest) for record in records[0]}
    for bits in (*RANGE_BITS, 63):
        children = {}
        for offset, digest in sorted(nodes.items()):
            children.setdefault(offset >> bits << bits, []).append(
                f"{offset:016x}{digest.hex()}"
            )
        hash_inputs = {
            node: "".join(entries).upper().encode()
            for node, entries in children.items()
        }
        nodes = {
            node: hashlib.sha256(data).digest() for node, data in hash_inputs.items()
        }
    roots_df = forest.level(forest.height).filter(col("file") == FILES[0])
    assert [(row.digest, row.records) for row in roots_df.collect()] == [
        (nodes[0], len(records[0]))
    ]


def test_skips_subtrees_when_roots_match(spark, tmp_path, primary):
    _, forest, _ = primary
    shutil.copytree(f"{forest.folder}/nodes/level=2", tmp_path / "nodes" / "level=2")
    (tmp_path / "records").mkdir()
    roots_only_forest = MerkleForest(spark, str(tmp_path), RANGE_BITS)
    assert [
        row.finding for row in compare_replicas(forest, roots_only_forest).collect()
    ] == ["intact"] * len(FILES)


def test_empty_archives_have_no_findings(spark, tmp_path):
    archive_dirs = [str(tmp_path / name) for name in ("one", "other")]
    assert [
        write_warc(make_pages_df(spark, [], 2), path, NOW).count()
        for path in archive_dirs
    ] == [0, 0]
    assert audit_archives(spark, *archive_dirs).collect() == []
