"""Resuming an interrupted featurization produces the same output as an uninterrupted run."""

import pytest

from termloom.operators.analyzers import DEFAULT, STEM_STOP, STOP
from termloom.plans import dumps
from termloom.sources import stores
from tests.helpers import (
    simulate_large_data,
    page,
    get_physical_plan,
    read_text_output,
    collect_sorted,
)

VARIANTS = (DEFAULT, STEM_STOP)
TEXTS = ["the cats ran", "a cat runs", "the running cats", ""]


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    folder = tmp_path_factory.mktemp("dump")
    (folder / "export.xml").write_text("".join(map(page, [1, 2, 2, "none"], TEXTS)))
    return folder


@pytest.fixture(scope="module")
def unbroken(spark, dump, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("unbroken")
    featurize(spark, dump, output_dir)
    return output_dir


def featurize(spark, dump, output_dir, min_df=2, **options):
    dumps.featurize_dump(spark, str(dump), str(output_dir), VARIANTS, min_df, **options)


def read_outputs(spark, output_dir):
    return [
        (
            read_text_output(dumps.variant_folder(str(output_dir), variant).dictionary),
            collect_sorted(dumps.read_features(spark, str(output_dir), [variant])),
        )
        for variant in VARIANTS
    ]


def get_completed_file_mtimes(output_dir):
    folders = [marker.parent for marker in output_dir.rglob("_SUCCESS")]
    return {
        path: path.stat().st_mtime_ns for folder in folders for path in folder.iterdir()
    }


@pytest.mark.parametrize("last_written", ["dict-df.txt", "docs-encoded"])
def test_resume_completes_interrupted_run(
    spark, dump, unbroken, tmp_path, last_written
):
    def interrupt_after_write(path):
        if path.endswith(last_written):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        featurize(spark, dump, tmp_path, on_written=interrupt_after_write)
    incomplete_dir = tmp_path / "default" / "docs-bagsOfWords"
    incomplete_dir.mkdir()
    # Simulate a truncated Parquet file left by a crashed writer.
    (incomplete_dir / "part-00000.parquet").write_bytes(b"PAR1")
    mtimes_before = get_completed_file_mtimes(tmp_path)

    featurize(spark, dump, tmp_path, resume=True)
    assert read_outputs(spark, tmp_path) == read_outputs(spark, unbroken)
    assert mtimes_before.items() < get_completed_file_mtimes(tmp_path).items()
    assert list(tmp_path.glob("default/_unfinished-*/part-00000.parquet"))


def test_stop_word_removal_from_stored_ids_matches_removal_from_text(
    spark, dump, tmp_path, monkeypatch
):
    from_text_dir = str(tmp_path / "from-text")
    from_ids_dir = str(tmp_path / "from-ids")
    dumps.featurize_dump(spark, str(dump), from_text_dir, [STOP], min_df=1)
    dumps.featurize_dump(spark, str(dump), from_ids_dir, [DEFAULT], min_df=1)
    monkeypatch.setattr(
        dumps, "read_records", lambda *_: pytest.fail("The dump was read again")
    )
    dumps.featurize_dump(
        spark, str(dump), from_ids_dir, [DEFAULT, STOP], min_df=1, resume=True
    )

    baseline, resumed = (
        dumps.variant_folder(path, STOP) for path in (from_text_dir, from_ids_dir)
    )
    assert read_text_output(baseline.dictionary) == read_text_output(resumed.dictionary)
    for expected, actual in [
        (baseline.encoded, resumed.encoded),
        (baseline.bags, resumed.bags),
    ]:
        assert collect_sorted(spark.read.parquet(actual)) == collect_sorted(
            spark.read.parquet(expected)
        )


def test_resume_is_noop_for_completed_run(spark, dump, unbroken):
    mtimes_before = get_completed_file_mtimes(unbroken)
    featurize(spark, dump, unbroken, resume=True, on_written=pytest.fail)
    assert get_completed_file_mtimes(unbroken) == mtimes_before


def test_rejects_overwrite_and_resume_with_different_config_or_input(
    spark, dump, unbroken, tmp_path
):
    (tmp_path / "export.xml").write_text(page(9))
    with pytest.raises(FileExistsError):
        featurize(spark, dump, unbroken)
    with pytest.raises(ValueError, match="The run began with"):
        featurize(spark, dump, unbroken, min_df=3, resume=True)
    with pytest.raises(ValueError, match="The run began with"):
        featurize(spark, tmp_path, unbroken, resume=True)


def test_pages_without_id_are_reported_and_not_stored(spark, unbroken):
    missing_id_df = spark.read.parquet(str(unbroken / "docs-without-id"))
    features_df = dumps.read_features(spark, str(unbroken), [DEFAULT])
    assert collect_sorted(missing_id_df, "file_name") == [("export.xml",)]
    assert collect_sorted(features_df, "doc_id") == [(1,), (2,), (2,)]


def test_read_features_matches_stored_bags_without_sort_merge_join(spark, unbroken):
    for variant in VARIANTS:
        with simulate_large_data(spark):
            features_df = dumps.read_features(spark, str(unbroken), [variant])
            assert "SortMergeJoin" not in get_physical_plan(features_df)
        bags_df = stores.read_bags(
            spark, dumps.variant_folder(str(unbroken), variant).bags
        )
        assert collect_sorted(features_df, *dumps.PAGE_KEY, "pairs") == collect_sorted(
            bags_df, *dumps.PAGE_KEY, "pairs"
        )


def test_same_file_name_in_different_folders_does_not_collide(spark, tmp_path):
    for folder, text in {
        "a": page(2, "cat") + page(1, "cat"),
        "b": page(1, "dog dog dog"),
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "xaa").write_text(text)
    matrix_df = dumps.dump_to_matrix(
        spark, f"{tmp_path}/b,{tmp_path}/a", f"{tmp_path}/out", min_df=1
    )
    stored_rows = collect_sorted(
        dumps.read_features(spark, f"{tmp_path}/out", [DEFAULT]), "folder", "doc_id"
    )
    assert [(folder[-2:], doc_id) for folder, doc_id in stored_rows] == [
        ("/a", 1),
        ("/a", 2),
        ("/b", 1),
    ]
    assert collect_sorted(matrix_df.selectExpr("doc_id", "array_max(cells.tf)")) == [
        (1, 3),
        (2, 1),
    ]
    assert (
        all(stores.BAGS_NAME in path for path in matrix_df.inputFiles())
        and matrix_df.inputFiles()
    )
