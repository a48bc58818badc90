"""Indexing, fetching and splitting preserve every page byte for byte, regardless of file boundaries."""

import bz2
import gzip
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from termloom.plans.indexing import PageIndex, with_records
from termloom.plans.splitting import assign_pages_to_files, split_dump
from termloom.sources.files import Files
from termloom.sources.outline import SegmentIndex
from tests.helpers import make_df, page, get_physical_plan, settings, collect_sorted
from tests.test_dump_reader import RECORD_PATTERN, make_large_dump

LOCATION_COLUMNS = "folder first_file start_offset last_file end_offset n_bytes".split()
SMALL_SPLITS_CONFIG = {"spark.sql.files.maxPartitionBytes": 9000}


def write_split_files(folder, content, split_offsets):
    """Split bytes at the given offsets into files named ``e-xaa``, ``e-xab`` and so on."""
    folder.mkdir()
    for i, (start, end) in enumerate(
        pairwise([0, *sorted(split_offsets), len(content)])
    ):
        (folder / f"e-x{chr(97 + i // 26)}{chr(97 + i % 26)}").write_bytes(
            content[start:end]
        )
    return folder


def read_expected_records(folder):
    """Concatenate a folder's files and yield each record with its source files and byte offsets."""
    files = sorted(folder.iterdir())
    byte_locations = [
        (file.name, offset) for file in files for offset in range(file.stat().st_size)
    ]
    for match in RECORD_PATTERN.finditer(b"".join(file.read_bytes() for file in files)):
        last_file, last_offset = byte_locations[match.end() - 1]
        location = *byte_locations[match.start()], last_file, last_offset + 1
        yield f"file:{folder}", *location, len(match[0]), match[0]


def fetch_record_bytes(index):
    return collect_sorted(
        with_records(index.entries()), *LOCATION_COLUMNS, col("record").cast("binary")
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Two synthetic dumps with shared file names, whose ends would form a spurious page if concatenated."""
    root = tmp_path_factory.mktemp("two exports")
    content = make_large_dump().encode()
    other_content = content.replace(b"Title", b"Other").replace(b"<id>5<", b"<id>x<")
    return [
        write_split_files(
            root / "a", content, random.Random(1).sample(range(len(content)), 3)
        ),
        write_split_files(root / "b 100%", other_content, [3, 3, 700, 900, 20_000]),
    ]


@pytest.fixture(scope="module")
def index(spark, folders, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("index") / "pages")
    with settings(spark, SMALL_SPLITS_CONFIG):
        PageIndex.build(
            spark, [str(folder) for folder in reversed(folders)], output_dir
        )
    return PageIndex(spark, output_dir)


def test_index_matches_records_parsed_from_concatenated_files(index, folders):
    expected = [row for folder in folders for row in read_expected_records(folder)]
    assert len(expected) == 400 and sum(row[1] != row[3] for row in expected) > 3
    assert fetch_record_bytes(index) == expected


def test_index_handles_splits_inside_tags_and_multibyte_characters(spark, tmp_path):
    # Synthetic records, one with invalid UTF-8. Each is split one byte later than the previous one.
    record = "<page>é</page>".encode()
    content = record * 16 + b"<page>\xff</page><page>open<<page>tiny files</page>"
    split_offsets = [
        *range(0, 16 * len(record), len(record) + 1),
        *range(len(content))[-25::4],
    ]
    folder = write_split_files(tmp_path / "dump", content, split_offsets)
    index = PageIndex.build(spark, str(folder), str(tmp_path / "index"))
    assert fetch_record_bytes(index) == list(read_expected_records(folder))


def test_fetch_accepts_id_list_or_dataframe(spark, index):
    expected = [
        (i, title, page(i, "é" * i, title))
        for i in (3, 9)
        for title in ("Other", "Title")
    ]
    ids_df = make_df(spark, [(3,), (3,), (9,), (None,), (999,)], "doc_id bigint")
    for ids in ([9, 3, 999], ids_df):
        assert collect_sorted(index.fetch(ids), "doc_id", "title", "record") == expected
        assert "FileScan text" not in get_physical_plan(index.fetch(ids))
    assert "In(doc_id, [3,9])" in get_physical_plan(index.fetch([3, 9]))
    assert index.fetch([]).isEmpty()
    assert index.entries().filter("doc_id IS NULL").count() == 1


def test_index_supports_custom_tags_and_compression_and_detects_modified_files(
    spark, tmp_path
):
    (tmp_path / "dump").mkdir()
    for name, compress in {
        "a": bytes,
        "b.gz": gzip.compress,
        "c.bz2": bz2.compress,
    }.items():
        (tmp_path / "dump" / name).write_bytes(
            compress(f"{name}]] [[{name}]] [[to ".encode())
        )
    index = PageIndex.build(spark, f"{tmp_path}/dump", f"{tmp_path}/index", "[[", "]]")
    records = [row[-1].decode() for row in fetch_record_bytes(index)]
    assert records == ["[[a]]", "[[to b.gz]]", "[[b.gz]]", "[[to c.bz2]]", "[[c.bz2]]"]
    (tmp_path / "dump" / "a").write_text("a]] [[A]] [[to ")
    with pytest.raises(PythonException, match="has changed since it was indexed"):
        fetch_record_bytes(index)


@pytest.mark.parametrize("file_system", ["mounted", "joining", "plain"])
def test_split_dump_preserves_pages_from_multiple_folders(
    spark, folders, tmp_path, monkeypatch, file_system
):
    config = dict(SMALL_SPLITS_CONFIG)
    if file_system != "mounted":
        monkeypatch.setattr(Files, "mounted_path", lambda *_: None)
    if file_system == "joining":
        config["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
        config["fs.file.impl.disable.cache"] = True
    with settings(spark, config):
        split_dump(
            spark, [str(folder) for folder in reversed(folders)], f"{tmp_path}/out", 3
        )
    lines = [
        row[-1] + b"\n" for folder in folders for row in read_expected_records(folder)
    ]
    expected = [b""] * 3
    *start_offsets, total_bytes = accumulate(map(len, lines), initial=0)
    for offset, line in zip(start_offsets, lines):
        expected[3 * offset // total_bytes] += line
    assert [
        (tmp_path / "out" / name).read_bytes() for name in ("xaa", "xab", "xac")
    ] == expected


def test_assign_pages_to_files_does_not_shuffle_whole_pages(spark, folders):
    segment_index = SegmentIndex(spark, str(folders[0]))
    assigned_df = assign_pages_to_files(segment_index, 3)
    plan_above_scan, _ = get_physical_plan(assigned_df).split("FileScan text")
    assert "Exchange" not in plan_above_scan
    assert segment_index.sizes().agg(F.sum(octet_length("loose"))).first()[0] < 10
    assert not {"record", "value"} & set(segment_index.sizes().columns)
    with settings(spark, SMALL_SPLITS_CONFIG), pytest.raises(
        PySparkException, match="have changed"
    ):
        assigned_df.select("*").collect()
