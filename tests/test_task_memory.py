"""Python worker memory usage stays bounded regardless of document length or count."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from termloom.functions import bags, batches
from termloom.learning import sparse
from termloom.learning.vectors import SparseVectors
from termloom.operators import analyzers, retrieval
from termloom.operators.encoding import encode, ids_by_term, to_bags
from termloom.operators.matrix import from_bags
from termloom.operators.retrieval import search
from termloom.plans import dumps
from termloom.scaling import lookup, workspace
from termloom.scaling.workspace import BATCH_BYTES, BATCH_BYTES_SETTING
from termloom.sources import archive
from tests.helpers import make_df, get_physical_plan, settings, collect_sorted

N_DOCUMENTS, N_WORDS = 250, 5000
IDS_EXPR = f"sequence(int(id), int(id) + {N_WORDS - 1})"
WORDS_EXPR = f"cast({IDS_EXPR} AS array<string>)"
# Allow headroom because a batch includes the row that pushes it over the limit.
MAX_BATCH_BYTES = 1.1 * BATCH_BYTES


@pytest.fixture
def documents(spark, monkeypatch):
    """Yield IDs for long documents in one partition, failing the task on any oversized batch."""
    original_list_offsets = batches.list_offsets
    max_bytes = MAX_BATCH_BYTES

    def checked_list_offsets(list_array):
        if list_array.nbytes > max_bytes:
            raise MemoryError(f"A batch has {list_array.nbytes} bytes")
        return original_list_offsets(list_array)

    for module in (bags, batches, sparse):
        monkeypatch.setattr(module, "list_offsets", checked_list_offsets)
    with settings(spark, {BATCH_BYTES_SETTING: BATCH_BYTES}):
        spark.conf.unset(BATCH_BYTES_SETTING)
        yield spark.range(N_DOCUMENTS, numPartitions=1).withColumn("doc_id", col("id"))


def make_numeric_vocabulary(spark, n_terms):
    return ids_by_term(
        spark.range(n_terms).selectExpr("string(id) AS term", "int(id) AS term_id")
    )


def test_long_documents_are_stemmed_in_small_batches(documents):
    tokens_df = documents.selectExpr(f"{WORDS_EXPR} AS tokens")
    analyzed_df = analyzers.store_analyzed(tokens_df, analyzers.VARIANTS)
    assert analyzed_df.filter("stems = tokens").count() == N_DOCUMENTS


def test_long_documents_are_encoded_in_small_batches(spark, documents):
    tokens_df = documents.selectExpr("id", f"{WORDS_EXPR} AS tokens")
    encoded_df = encode(
        tokens_df, make_numeric_vocabulary(spark, N_DOCUMENTS + N_WORDS)
    )
    assert encoded_df.filter(f"term_ids = {IDS_EXPR}").count() == N_DOCUMENTS


def test_model_is_applied_to_long_vectors_in_small_batches(documents):
    vectors_df = documents.selectExpr(
        f"{IDS_EXPR} AS term_ids", f"array_repeat(1D, {N_WORDS}) AS weights"
    )
    sizes_df = SparseVectors(vectors_df).apply(
        None, lambda batch: {"n": [len(batch.rows.values)]}, "n bigint"
    )
    assert sizes_df.agg(F.sum("n")).first()[0] == N_DOCUMENTS * N_WORDS


def make_long_bags(documents):
    return documents.selectExpr(
        "doc_id", "'f' AS file_name", "id AS row_no", f"{IDS_EXPR} AS pairs"
    )


def test_long_bags_are_loaded_in_small_batches(documents):
    matrix_df = from_bags(make_long_bags(documents))
    assert collect_sorted(matrix_df, size("cells")) == [(N_WORDS // 2,)] * N_DOCUMENTS


def test_long_documents_are_converted_to_bags_in_small_batches(documents):
    bags_df = to_bags(documents.selectExpr(f"{IDS_EXPR} AS term_ids"))
    assert collect_sorted(bags_df, size("pairs")) == [(2 * N_WORDS,)] * N_DOCUMENTS


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_deserialized_vocabulary_fits_within_measured_size(spark):
    vocabulary = make_numeric_vocabulary(spark, 50_000)
    serialized = pickle.dumps(vocabulary._broadcast.value, pickle.HIGHEST_PROTOCOL)
    assert (
        measure_peak_memory(lambda: pickle.loads(serialized))[1]
        <= vocabulary.size.n_bytes
    )


def test_large_vocabulary_lookup_is_zero_copy(spark):
    vocabulary = make_numeric_vocabulary(spark, 300_000)
    max_overhead_bytes = 100_000
    assert len(pickle.dumps(vocabulary._broadcast.value)) < max_overhead_bytes

    bytes_before = pa.total_allocated_bytes()
    entries = workspace.read_broadcast_table(vocabulary._broadcast)
    codes = entries["_code"].to_numpy()
    assert pa.total_allocated_bytes() - bytes_before < max_overhead_bytes < codes.nbytes
    assert codes.ctypes.data == entries["_code"].chunk(0).buffers()[1].address

    tokens_expr = "array(string(id), 'unknown', NULL, string(299999 - id)) AS tokens"
    encoded_df = encode(
        spark.range(300_000, numPartitions=4).selectExpr("id", tokens_expr), vocabulary
    )
    assert (
        encoded_df.filter("term_ids = array(int(id), int(299999 - id))").count()
        == 300_000
    )


@pytest.mark.parametrize("n_terms", [0, 40])
def test_encode_with_memory_mapped_vocabulary(spark, monkeypatch, either_size, n_terms):
    monkeypatch.setattr(workspace, "WORKER_COPY_BYTES", -1)
    rows = [(1, [None, *map(str, range(60))]), (2, []), (3, None)]
    tokens_df = make_df(spark, rows, "doc_id int, tokens array<string>")
    encoded_df = encode(tokens_df, make_numeric_vocabulary(spark, n_terms))
    assert collect_sorted(encoded_df) == [(1, list(range(n_terms))), (2, []), (3, [])]


def test_micro_batch_vocabularies_do_not_leak_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(workspace, "WORKER_COPY_BYTES", -1)
    input_dir = str(tmp_path / "inbox")
    encoded_rows = []
    files_before = set(spark.sparkContext.listFiles)
    make_df(spark, [(["3", "x", "1"],)], "tokens array<string>").write.parquet(
        input_dir
    )

    def encode_batch(batch_df, _):
        encoded_rows.extend(
            collect_sorted(encode(batch_df, make_numeric_vocabulary(spark, 5)))
        )

    writer = (
        spark.readStream.schema("tokens array<string>").parquet(input_dir).writeStream
    )
    writer = writer.foreachBatch(encode_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert encoded_rows == [([3, 1],)]
    assert set(spark.sparkContext.listFiles) == files_before


def test_encode_resolves_hash_collisions(spark, monkeypatch):
    original_codes = lookup._codes
    monkeypatch.setattr(lookup, "_codes", lambda keys: original_codes(keys) % 3)
    tokens_df = make_df(
        spark, [([None, *map(str, range(60, -1, -1))],)], "tokens array<string>"
    )
    assert collect_sorted(encode(tokens_df, make_numeric_vocabulary(spark, 40))) == [
        (list(range(39, -1, -1)),)
    ]


def test_term_block_addition_has_low_memory_overhead():
    term_ids = np.arange(30_000)
    left, right = (
        sparse.TermBlock(ids, np.ones((len(ids), 64)))
        for ids in (term_ids[1:], term_ids[::2])
    )
    total, peak_bytes = measure_peak_memory(lambda: left.plus(right))
    assert (total.values.T == (term_ids > 0).astype(int) + (term_ids % 2 == 0)).all()
    assert peak_bytes < 1.3 * total.values.nbytes


def test_long_bags_are_searched_in_small_batches(spark, documents):
    queries_df = make_df(spark, [(1, "2")], "search_id int, text string")
    results_df = search(
        from_bags(make_long_bags(documents)),
        queries_df,
        make_numeric_vocabulary(spark, 9),
    )
    assert collect_sorted(results_df, "doc_id") == [(0,), (2,)]


def test_search_uses_one_python_worker_per_task(spark, monkeypatch):
    plans = []
    original_materialize = workspace.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    for module in (workspace, retrieval):
        monkeypatch.setattr(module, "materialize", materialize_spy, raising=False)
    rows = [(1, "f", 0, [2, 3, 3, 4]), (2, "f", 1, [4, 1]), (3, "f", 2, [])]
    matrix_df = from_bags(make_df(spark, rows, "stored_bags"))
    queries_df = make_df(
        spark, [(1, "2"), (2, "3 3 unknown"), (3, None)], "search_id int, text string"
    )
    results_df = search(matrix_df, queries_df, make_numeric_vocabulary(spark, 9))
    assert (
        max(
            plan.count("EvalPython") for plan in [*plans, get_physical_plan(results_df)]
        )
        == 1
    )
    assert collect_sorted(results_df) == [
        (1, 1, 1, pytest.approx(0.6)),
        (2, 1, 1, pytest.approx(0.8)),
    ]


def test_long_chunks_are_restored_in_small_batches(documents, monkeypatch, tmp_path):
    original_groupby = archive.groupby
    max_bytes = MAX_BATCH_BYTES

    def checked_groupby(chunks, key):
        chunks = list(chunks)
        if sum(len(content) for _, _, content in chunks) > max_bytes:
            raise MemoryError(f"A batch has {len(chunks)} long chunks")
        return original_groupby(chunks, key)

    monkeypatch.setattr(archive, "groupby", checked_groupby)
    body_expr = "repeat('x', 19999) AS body"
    chunks_df = documents.selectExpr("'dump' AS file_name", "id AS chunk_no", body_expr)
    archive.restore_text_files(chunks_df, str(tmp_path / "restored"))
    assert (tmp_path / "restored" / "dump").read_text() == (
        "x" * 19999 + "\n"
    ) * N_DOCUMENTS


def test_long_pages_from_multiple_folders_are_featurized_in_small_batches(
    spark, documents, tmp_path
):
    # Synthetic pages, long enough that each core processes more than one batch.
    folders = [tmp_path / "first", tmp_path / "second"]
    text = ("w" * 99 + " ") * 400
    for folder in folders:
        folder.mkdir()
        pages = (
            f"<page><id>{i}</id><text>{text}</text></page>\n"
            for i in range(N_DOCUMENTS)
        )
        (folder / "xaa").write_text("".join(pages))
    output_dir = str(tmp_path / "features")
    variants = [analyzers.DEFAULT]
    dumps.featurize_dump(spark, list(map(str, folders)), output_dir, variants)
    bags_df = spark.read.parquet(
        dumps.variant_folder(output_dir, analyzers.DEFAULT).bags
    )
    assert collect_sorted(bags_df, "pairs") == [([0, 400],)] * (2 * N_DOCUMENTS)
