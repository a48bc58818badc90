"""Tests for page fields, versions and categories, using valid and malformed synthetic records."""

import random
from itertools import product

import pytest

from termloom.operators import categories, pages
from termloom.plans.maintenance import quarantine_records
from termloom.scaling.lookup import Lookup
from tests.helpers import make_df, page, get_physical_plan, collect_sorted


def make_records_df(spark, *texts):
    return make_df(
        spark, [(i, "file", text) for i, text in enumerate(texts)], "page_records"
    )


def make_category_page(name, *parents):
    return page(
        1, "".join(f"[[Category:{p}]]" for p in parents), title=f"Category:{name}"
    )


def test_parse_pages_extracts_first_match_verbatim(spark):
    links = "[[Category:Pets]] [[Category:Mammals|Cat]] [[Category:Pets]] [[:Category:Link]]"
    texts = [
        page(10, links, title="Cats &amp; dogs") + page(11),
        "<page><title>Two\nlines</title><id>x</id><id>007</id></page>",
        f"<id>{2**63}</id><id>1</id>",
        None,
    ]
    parsed_df = pages.parse_pages(make_records_df(spark, *texts)).drop(
        "file_name", "record"
    )
    raw_categories = ["Pets", "Mammals|Cat", "Pets"]
    assert collect_sorted(parsed_df) == [
        (0, 10, "Cats &amp; dogs", "2012-01-04T08:00:00Z", "editor", raw_categories),
        (1, 7, "", "", "", []),
        (2, None, "", "", "", []),
        (3, None, "", "", "", []),
    ]


def test_unused_fields_are_pruned_from_plan(spark):
    parsed_df = pages.parse_pages(spark.range(3).selectExpr("string(id) AS record"))
    assert get_physical_plan(parsed_df.select("title")).count("regexp_extract") == 1


def test_latest_versions_prefers_edit_timestamp_over_read_order(spark):
    timestamps = ["2011-01-01T00:00:00Z"] * 2 + [
        "2010-01-01T00:00:00Z",
        "2012-02-30T00:00:00Z",
    ]
    parsed_df = pages.parse_pages(
        make_records_df(spark, *(page(5, timestamp=t) for t in timestamps), None)
    )
    assert collect_sorted(
        pages.latest_versions(parsed_df), "doc_id", "record_id", "n_records"
    ) == [(5, 1, 4)]


def test_each_record_is_accepted_or_quarantined_unchanged(spark, tmp_path):
    multi_revision_page = page(2).replace("</page>", "<revision></page>")
    texts = [page(1), None, page(1) + "\n", page("x"), multi_revision_page]
    quarantine_records(make_records_df(spark, *texts), str(tmp_path / "out"))

    def read_table(name):
        df = spark.read.parquet(str(tmp_path / "out" / f"table={name}"))
        return collect_sorted(df, "record_id", "record", "status")

    error_statuses = ["missing", "unframed", "no_id", "multi_revision"]
    assert read_table("accepted") == [(0, texts[0], "ok")]
    assert read_table("quarantine") == list(zip(range(1, 5), texts[1:], error_statuses))


@pytest.mark.parametrize(
    ("levels", "width"), [(70, 1), (14, 12)], ids=["deep", "dense"]
)
def test_find_ancestors_matches_breadth_first_search(spark, levels, width):
    rng = random.Random(6)
    edge_indices = product(range(levels), range(width), range(width))
    edges = {
        (f"{level}.{child}", f"{level + 1}.{parent}")
        for level, child, parent in edge_indices
    }
    edges |= {tuple(f"r{i}" for i in rng.sample(range(30), 2)) for _ in range(45)}
    expected = []
    for start in {child for child, _ in edges}:
        visited, frontier, distance = {start}, {start}, 0
        while (
            frontier := {parent for child, parent in edges if child in frontier}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [(start, ancestor, distance) for ancestor in frontier]
    edges_df = make_df(spark, edges, "category string, parent string")
    assert collect_sorted(categories.find_ancestors(edges_df)) == sorted(expected)

    non_roots = {child for child, _ in edges}
    excluded = Lookup(make_df(spark, zip(non_roots), "ancestor string"), "ancestor")
    root_paths = [path for path in expected if path[1] not in non_roots]
    assert collect_sorted(categories.find_ancestors(edges_df, excluded)) == sorted(
        root_paths
    )


def test_pages_roll_up_to_nearest_top_category(spark):
    texts = [
        page(1, "[[Category:Pets]]"),
        page(2, "[[Category:Pets]] [[Category:Zoo]]"),
        page(3, "[[Category:Hen]]"),
        make_category_page("Pets", "Life", "Home"),
        make_category_page("Hen", "Egg"),
        make_category_page("Egg", "Hen"),
    ]
    top_categories_df = categories.top_categories(
        pages.parse_pages(make_records_df(spark, *texts))
    )
    assert collect_sorted(top_categories_df)[:3] == [
        (0, "Home", 1, 2),
        (1, "Zoo", 0, 3),
        (2, None, None, 0),
    ]
