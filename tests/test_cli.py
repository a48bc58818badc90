"""Tests for the CLI commands and the README example, using a small synthetic dump."""

import os
import re
from pathlib import Path

import pytest

from termloom.cli import main
from termloom.queries import catalog
from tests.brute_force import QUERY_VALIDATORS
from tests.helpers import make_df, page, read_text_output, collect_sorted
from tests.stated import REFERENCE_SQL

TOPICS = ["cats purring whiskers", "engines pistons fuel"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the printed rows."""
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "a.xml").write_text(
        "".join(page(i, TOPICS[i % 2]) for i in range(12))
    )

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        rows = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [row.replace("|", " ").split() for row in rows[1:]]

    return run_command


def test_dump_to_clusters_step_by_step(spark, tmp_path, run):
    report = run("featurize @dumps @features --analyzers stem --min-df 2")
    assert ["stem", "docs-bagsOfWords", "12"] in [row[:3] for row in report]
    assert (
        run("featurize @dumps @features --analyzers stem --min-df 2 --resume") == report
    )
    encode_command = (
        "encode @dumps @again --analyzer stem --dictionary @features/stem/dict-df.txt"
    )
    assert run(encode_command) == run("bags @again/docs-encoded @bags") == [["12"]]
    search_results = run("search @features/stem engine --analyzer stem --top 2")
    assert [row[:3] for row in search_results] == [["1", "1", "1"], ["1", "2", "3"]]
    assert run("matrix-size @bags")[0][1:] == ["12", "12"]

    original_path, rebuilt_path = (
        tmp_path / name for name in ("features/stem/docs-bagsOfWords", "bags")
    )
    assert collect_sorted(spark.read.parquet(str(original_path))) == collect_sorted(
        spark.read.parquet(str(rebuilt_path))
    )
    run("cluster-bags @bags @clusters -k 2")
    assignments_df = spark.read.parquet(str(tmp_path / "clusters" / "assignments"))
    assert collect_sorted(assignments_df, "doc_id", "cluster_id") == [
        (i, i % 2) for i in range(12)
    ]


def test_dump_to_clusters_in_single_command(tmp_path, run):
    assert run("cluster-dump @dumps @out -k 2 --min-df 2") == [["0", "6"], ["1", "6"]]
    for name in ("stemStop/dict-df.txt", "centroids", "assignments"):
        assert (tmp_path / "out" / name / "_SUCCESS").exists()


def test_dump_inspection_commands(run):
    assert run("revisions @dumps") == [["12", "0"]]
    assert run("revisions @dumps --pattern cats|whiskers") == [["12", "6"]]
    assert run("records @dumps @titles --start <title> --end </title>") == [["12"]]
    assert run("skipped @dumps @nothing") == []
    assert run("skipped @dumps @endings --end </revision>") == [["between", "96"]]


def test_compact_deduplicates_stored_bags(spark, tmp_path, run):
    rows = [
        (1, "f", 0, [3, 1]),
        (1, "f", 1, [3, 2]),
        (1, "g", 0, [3, 1]),
        (2, "g", 1, []),
    ]
    make_df(spark, rows, "stored_bags").write.parquet(f"{tmp_path}/bags")
    assert run("compact @bags @compacted") == [["edited", "1"], ["same", "1"]]
    assert run("matrix-size @compacted/docs-bagsOfWords")[0][1:] == ["2", "2"]


def test_detects_and_recovers_page_split_across_files(tmp_path, run):
    lines = "\n".join(page(i, "cats") for i in range(3)).splitlines(keepends=True)
    (tmp_path / "pieces").mkdir()
    (tmp_path / "pieces" / "export-xaa").write_text("".join(lines[:12]))
    (tmp_path / "pieces" / "export-xab").write_text("".join(lines[12:]))
    assert run("audit @pieces @audit") == [["2", "2", "2", "1"]]
    assert run("recover @pieces @recovered") == [["1"]]
    assert read_text_output(tmp_path / "recovered") == page(1, "cats") + "\n"
    assert run("split @pieces @even --files 3")[0][0] == "3"
    assert (tmp_path / "even" / "xab").read_text() == page(1, "cats") + "\n"
    assert run("index @pieces @index") == [["3", "1", "0"]]
    assert run("fetch @index @fetched --ids 1 7") == [["1"]]
    assert read_text_output(tmp_path / "fetched") == page(1, "cats") + "\n"


def test_featurize_table_with_custom_column_names(spark, tmp_path, run):
    rows = [(7, "The cats, the cat"), (8, None), (None, "a cat")]
    make_df(spark, rows, "key int, body string").write.parquet(str(tmp_path / "table"))
    options = "--id-column key --text-column body --analyzer stemStop --min-df 2"
    assert run(f"featurize-table @table @out {options}") == [["2"]]
    assert read_text_output(tmp_path / "out" / "dict-df.txt") == "0\tcat\t2\n"
    bags_df = spark.read.parquet(str(tmp_path / "out" / "docs-bagsOfWords"))
    assert collect_sorted(bags_df, "doc_id", "pairs") == [(7, [0, 2]), (8, [])]


def test_ingest_processes_each_file_once_regardless_of_age(spark, tmp_path, run):
    run("ingest @dumps @table")
    (tmp_path / "dumps" / "b.xml").write_text(page(12))
    os.utime(tmp_path / "dumps" / "b.xml", (1e9, 1e9))
    run("ingest @dumps @table")
    pages_df = spark.read.parquet(str(tmp_path / "table" / "pages"))
    assert collect_sorted(pages_df, "doc_id") == [(i,) for i in range(13)]


def test_runs_built_in_jobs(tmp_path, awkward_dir, run):
    assert run(f"run {awkward_dir} @sweep --job min_df_sweep") == [["8"]]
    run(f"run {awkward_dir} @built --job build_vocabulary")
    assert (tmp_path / "built" / "stored" / "dict-df.txt" / "_SUCCESS").exists()


def test_every_built_in_job_has_help_text_and_reference_check(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {catalog.purpose(name)}" in help_text for name in catalog.JOBS
    )
    assert set(catalog.JOBS.values()) == {*REFERENCE_SQL, *QUERY_VALIDATORS}


def test_readme_example_runs(spark, tmp_path, run, monkeypatch):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    monkeypatch.setattr("termloom.session.open_session", lambda: spark)
    namespace = {}
    exec(example.replace("dumps/", str(tmp_path / "dumps")), namespace)
    assert namespace["counts"].filter("size(counts) > 3").count() == 12
