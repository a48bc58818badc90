"""Record parsing is consistent across file splits, partition packing, file names and compression."""

import bz2
import gzip
import random
import re

import pytest
from pyspark.errors import PythonException

from termloom.operators import framing
from termloom.plans.dumps import read_pages
from termloom.sources.archive import restore_text_files
from termloom.sources.dump import fingerprint_files, read_chunks, read_records
from termloom.sources.files import Files
from termloom.sources.offsets import read_records_with_offsets, read_skipped_text
from tests.helpers import make_df, page, get_physical_plan, settings, collect_sorted

RECORD_PATTERN = re.compile(rb"<page>(?:(?!<page>).)*?</page>", re.DOTALL)

# Synthetic files, intentionally malformed.
MALFORMED_DUMPS = {
    "between": "x<page>a</page>y<page>b</page>",
    "two-byte": "<page>é</page>",
    "cut": "cut</page><page>a</page><page>cut",
    "attribute": '<page id="1">a</page>',
    "unclosed": "<page>a<page>b</page>",
    "doubled": "<<page>a</page></page>",
    "upper-case": "<PAGE>a</page>",
    "marked": "﻿<page></page><page>",
    "line ends + space": "<page>a\r\nb\r</page>\r\n",
    "glob[1],{a}*": "<page>named</page>",
    "empty": "",
}


def extract_expected_records(name, content):
    return [
        (name, match.end(), match[0].decode())
        for match in RECORD_PATTERN.finditer(content.encode())
    ]


def collect_records_with_offsets(spark, path):
    records_df = read_records_with_offsets(spark, str(path), "<page>", "</page>")
    return collect_sorted(records_df, "file_name", "end_offset", "record")


def make_large_dump():
    pages = (page(i, "é" * (1500 if i % 50 == 0 else i % 40)) for i in range(200))
    return "head</page>\n" + "\n".join(pages) + "\n<page>tail"


def test_malformed_files_yield_only_complete_records(spark, tmp_path):
    for name, content in MALFORMED_DUMPS.items():
        (tmp_path / name).write_bytes(content.encode())
    expected = sorted(
        row
        for item in MALFORMED_DUMPS.items()
        for row in extract_expected_records(*item)
    )
    assert ("cut", 24, "<page>a</page>") in expected
    assert collect_records_with_offsets(spark, tmp_path) == expected
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5}):
        assert collect_records_with_offsets(spark, tmp_path) == expected


@pytest.mark.parametrize("packed", [False, True], ids=["plain", "beside bzip2"])
def test_records_and_skipped_text_reconstruct_files(spark, tmp_path, packed):
    files = {
        name: content for name, content in MALFORMED_DUMPS.items() if name != "marked"
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    if packed:
        files["a.bz2"] = "é<page>é</page>é"
        (tmp_path / "a.bz2").write_bytes(bz2.compress(files["a.bz2"].encode()))
    reader_args = spark, str(tmp_path), "<page>", "</page>"
    skipped = collect_sorted(
        read_skipped_text(*reader_args), "file_name", "start_offset", "text", "reason"
    )
    records = collect_sorted(
        read_records_with_offsets(*reader_args), "file_name", "start_offset", "record"
    )
    reconstructed = dict.fromkeys(files, "")
    for name, start_offset, text, *_ in sorted(skipped + records):
        assert start_offset == len(reconstructed[name].encode())
        reconstructed[name] += text
    assert reconstructed == files
    assert [row[2:] for row in skipped if row[0] in ("between", "cut")] == [
        ("x", "between"),
        ("y", "between"),
        ("cut</page>", "unopened"),
        ("<page>cut", "unclosed"),
    ]


@pytest.mark.parametrize("split_bytes", [997, 10_000, 1_000_000])
def test_split_size_does_not_affect_records_or_order(spark, tmp_path, split_bytes):
    (tmp_path / "export").write_bytes(make_large_dump().encode())
    expected = extract_expected_records("export", make_large_dump())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_records_with_offsets(spark, tmp_path) == expected
        ordered_rows = collect_sorted(
            read_records(spark, str(tmp_path)), "row_no", "record"
        )
    assert len(expected) == 200
    assert [record for _, record in ordered_rows] == [record for *_, record in expected]


@pytest.mark.parametrize(
    ("name", "pack"), [("a.gz", gzip.compress), ("a.bz2", bz2.compress)]
)
def test_reads_compressed_files(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(make_large_dump().encode()))
    assert collect_records_with_offsets(spark, tmp_path) == extract_expected_records(
        name, make_large_dump()
    )


def test_offsets_are_exact_across_bzip2_splits(spark, tmp_path):
    content = "".join(
        page(i, random.Random(i).randbytes(500).hex()) for i in range(300)
    )
    (tmp_path / "a.bz2").write_bytes(bz2.compress(content.encode(), compresslevel=1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        assert collect_records_with_offsets(
            spark, tmp_path
        ) == extract_expected_records("a.bz2", content)


def test_offset_reader_uses_single_scan_without_staging_shuffle_or_udf(spark, tmp_path):
    (tmp_path / "export").write_text(page(1))
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    plan = get_physical_plan(
        read_records_with_offsets(spark, str(tmp_path), "<page>", "</page>")
    )
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    assert plan.count("Scan") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Join", "parquet"))


def test_same_named_files_in_different_folders_are_distinct(spark, tmp_path):
    for name in "AB":
        (tmp_path / name).mkdir()
        (tmp_path / name / "e-xaa").write_text(
            f"<page>{name}</page>\n<page>{name}-head\n"
        )
        (tmp_path / name / "e-xab").write_text(f"{name}-tail</page>\n")
    paths = f"{tmp_path}/B,{tmp_path}/A"
    folder_uris = {name: f"file:{tmp_path}/{name}" for name in "AB"}
    assert collect_sorted(
        read_records_with_offsets(spark, paths, "<page>", "</page>")
    ) == [(folder_uris[name], "e-xaa", 0, 14, f"<page>{name}</page>") for name in "AB"]
    assert collect_sorted(framing.recover_cut_pages(read_chunks(spark, paths))) == [
        (folder_uris[name], "e-xaa", "e-xab", f"<page>{name}-head\n{name}-tail</page>")
        for name in "AB"
    ]
    audit_df = framing.audit_files(read_chunks(spark, paths))
    assert collect_sorted(audit_df, "folder", "file_name", "n_bytes") == [
        (folder_uris[name], *file_info)
        for name in "AB"
        for file_info in [("e-xaa", 28), ("e-xab", 14)]
    ]
    assert (
        len({fingerprint_files(spark, path).first() for path in paths.split(",")}) == 2
    )


def test_tags_are_matched_literally(spark, tmp_path):
    (tmp_path / "log").write_text("x(*a*)(*b(*c*)")
    assert collect_sorted(read_records(spark, str(tmp_path), "(*", "*)"), "record") == [
        ("(*a*)",),
        ("(*c*)",),
    ]


@pytest.mark.parametrize(("start", "end"), [("", "]"), ("[", ""), ("|", "||")])
def test_rejects_invalid_tags(spark, tmp_path, start, end):
    with pytest.raises(ValueError, match="tag must not be empty"):
        read_records(spark, str(tmp_path), start, end)


def test_filtering_pages_does_not_affect_record_boundaries(spark, tmp_path):
    (tmp_path / "export").write_text(page(1) + page(2))
    pages_df = read_pages(spark, str(tmp_path)).filter("record LIKE '%<id>1<%'")
    assert collect_sorted(pages_df, "doc_id") == [(1,)]
    assert "Exchange" not in get_physical_plan(pages_df)


@pytest.mark.parametrize("file_system", ["mounted", "joining", "plain"])
def test_restored_files_are_byte_identical(spark, tmp_path, monkeypatch, file_system):
    rows = [
        ("hot" if i % 3 else f"f{i % 2}", 1000 * i - 9000, f"é {i}\r\n")
        for i in range(90)
    ]
    chunks_df = make_df(spark, random.Random(1).sample(rows, len(rows)), "dump_chunks")
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    if file_system != "mounted":
        monkeypatch.setattr(Files, "mounted_path", lambda *_: None)
    if file_system == "joining":
        conf["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
        conf["fs.file.impl.disable.cache"] = True
    with settings(spark, conf):
        assert Files(spark).can_concatenate(str(tmp_path)) == (file_system == "joining")
        restore_text_files(chunks_df, str(tmp_path / "out"))
    for name in ("hot", "f0", "f1"):
        expected = "".join(
            f"{body}\n" for file_name, _, body in rows if file_name == name
        )
        assert (tmp_path / "out" / name).read_bytes() == expected.encode()


def test_restore_writes_large_file_in_parts_on_object_store(
    spark, tmp_path, monkeypatch
):
    lines = make_large_dump().split("\n")
    rows = [("_hot", 20 * i, line) for i, line in enumerate(lines)] + [
        ("small", 0, page(1))
    ]
    monkeypatch.setattr(Files, "mounted_path", lambda *_: None)
    output_dir = restore_text_files(
        make_df(spark, rows, "dump_chunks"), f"{tmp_path}/out", "<page>"
    )
    parts = sorted((tmp_path / "out").glob("escaped*"))
    expected = extract_expected_records(
        "_hot", make_large_dump()
    ) + extract_expected_records("small", page(1))
    assert len(parts) > 5
    assert (
        b"".join(part.read_bytes() for part in parts)
        == f"{make_large_dump()}\n".encode()
    )
    assert collect_records_with_offsets(spark, output_dir) == expected
    ordered_rows = collect_sorted(
        read_records(spark, output_dir), "file_name", "row_no", "record"
    )
    assert [record for *_, record in ordered_rows] == [
        record for *_, record in expected
    ]


def test_restore_rejects_folder_not_shared_with_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Files, "mounted_path", lambda *_: f"{tmp_path}/elsewhere")
    with pytest.raises(PythonException, match="is not shared"):
        restore_text_files(
            make_df(spark, [("a", 0, "x")], "dump_chunks"), f"{tmp_path}/out"
        )


def test_restore_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        restore_text_files(
            make_df(spark, [("a", 0, "x")], "dump_chunks"), str(tmp_path)
        )


def test_audit_counts_pages_spanning_blocks(spark):
    rng = random.Random(2)
    bodies = [
        "".join(rng.choices(["<page>", "</page>", "x", "x"], k=2)) for _ in range(300)
    ]
    content = "".join(f"{body}\n" for body in bodies)
    chunks_df = make_df(
        spark, [("f", i, body) for i, body in enumerate(bodies)], "dump_chunks"
    )
    audit_df = framing.audit_files(chunks_df, block_bits=2)
    assert collect_sorted(audit_df, "n_bytes", "n_pages") == [
        (len(content), len(extract_expected_records("f", content)))
    ]


def test_recovers_page_split_across_three_files(spark):
    rows = [
        ("e-xaa", 0, "<page>whole</page><page>one"),
        ("e-xab", 0, "two"),
        ("e-xac", 0, "three</page><page>never closed"),
        ("f-xad", 0, "another export</page>"),
    ]
    recovered_df = framing.recover_cut_pages(make_df(spark, rows, "dump_chunks"))
    assert collect_sorted(recovered_df) == [
        ("e-xaa", "e-xac", "<page>one\ntwo\nthree</page>")
    ]


@pytest.mark.parametrize("split_bytes", [2999, 1_000_000])
def test_concatenated_chunks_match_source_files(spark, tmp_path, split_bytes):
    contents = {
        "long": make_large_dump() + "\n",
        "blank": "\n\n",
        "line ends": "a\r\n\rb\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 600,
    }
    with settings(spark, conf):
        chunks = collect_sorted(read_chunks(spark, str(tmp_path)).drop("folder"))
    assert len({chunk[:2] for chunk in chunks}) == len(chunks)
    for name, content in contents.items():
        assert (
            "".join(body + "\n" for file_name, _, body in chunks if file_name == name)
            == content
        )
