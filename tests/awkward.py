"""A small synthetic dataset of edge cases, including intentionally malformed records."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from termloom.sources.tables import SCHEMAS, table_path
from tests.helpers import make_arrow_table, page

WORDS = (
    "the this was being cats cat running runs ponies generalizations o'vel k-52 café null 007 "
    "ΟΔΟΣ İzmir 東京 한국 &amp;lt;b&amp;gt; &lt;ref&gt; a@example.org 1,0,1"
).split()
INT32_MAX = 2**31 - 1

CATEGORY_PARENTS = {
    "Pets": ["Animals", "Home", "Pets"],
    "Animals": ["Life"],
    "Home": ["Life", "Things"],
    "Loop A": ["Loop B"],
    "Loop B": ["Loop A"],
    "Leaky loop": ["Leak"],
    "Leak": ["Leaky loop", "Things"],
    "Self": ["Self"],
    "": ["Life"],
    **{f"Step {i}": [f"Step {i + 1}"] for i in range(6)},
}

EDGE_CASE_RECORDS = [
    None,
    "",
    "no tags at all",
    page(1, "cut short")[:-9],
    " " + page(2),
    page("x9", "the cats"),
    page("0" * 30 + "7", "padded id"),
    page(2**63 - 1, "largest id"),
    page(2**63, "id too large"),
    page(3, title="", timestamp="2011-02-30T00:00:00Z"),
    page(3, title="two lines", timestamp="2012-01-04T24:00:00Z", author="Editor"),
    page(300, timestamp="2012-01-04T08:00:60Z"),
    page(300, timestamp="2012-1-4T08:00:00Z"),
    page(
        301,
        "[[Category:]] x]] [[Category: |k]] [[category:no]] [[:Category:no]] [[Category:a\nb]]",
    ),
    page(
        302,
        "[[Category: Pets |k]] [[Category:Pets]] [[Category: Pets]] [[Category:😀]]",
    ),
    page(303, "[[Category:￮]] [[Category:😀]] [[Category:Step 0]]").replace(
        "\n", "\r\n"
    ),
    page(304, "x").replace("</page>", "<revision></revision></page>"),
    page(305, "1,0," * 30_000),
    page(306, " ".join(f"[[Category:Wide {i}]]" for i in range(70))),
]


def write_tables(folder, tables):
    """Write each input table as Parquet; any table missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def make_edge_case_tables():
    """Return the rows of every input table."""
    rng = random.Random(5)
    records = [
        _make_random_page(rng, 9 if i % 3 == 0 else i) for i in range(130)
    ] + EDGE_CASE_RECORDS
    records += [
        page(
            400 + i,
            " ".join(f"[[Category:{p}]]" for p in parents),
            title=f"Category:{name}",
        )
        for i, (name, parents) in enumerate(CATEGORY_PARENTS.items())
    ]
    records += records[:3]
    return {
        "page_records": [
            (i, "blank" if not r else f"f{i % 2}", r) for i, r in enumerate(records)
        ],
        "dump_chunks": _make_chunks(rng, [record for record in records if record]),
        "page_updates": _make_updates(rng),
        "documents": list(enumerate([*records, " \t\x0b\f\r\n", "no break"])),
        "dictionary_lines": [(line,) for line in _make_dictionary()],
        "encoded_docs": [
            (i, i % 7, ids)
            for i, ids in enumerate(
                [None, [], [4], [3, 3, 3], [-1, INT32_MAX, -1]]
                + [rng.choices(range(12), k=rng.randrange(30)) for _ in range(40)]
            )
        ],
        "stored_bags": _make_bags(rng),
        "doc_categories": [
            (i % 90, rng.choice(["a", "b", "É", None])) for i in range(130)
        ]
        + [(200, "empty only"), (200, "empty only"), (9999, "no bag")],
        "start_centroids": [
            (7, [0.0, 2.0, 0.0, 1.0]),
            (-3, [0.0, 0.0, 0.0, 0.0, 0.0, 5.0, -1.0, 3.0]),
            (8, [0.0, 4.0, 0.0, 2.0]),
            (2**40, [0.0] * 9 + [1.0, 1.0]),
            (0, []),
        ],
        "dense_vectors": list(
            enumerate(
                [
                    None,
                    [],
                    [9.0],
                    [0.0, 1.0],
                    [-0.0, 1.0],
                    [nan, 1.0],
                    [nan, 1.0],
                    [inf, 1.0],
                ]
                + [[-inf] * 8, [nan] * 8, *[[0.0] * 8] * 30]
                + [[rng.gauss(i % 4, 0.3) for _ in range(8)] for i in range(60)]
            )
        ),
    }


def _make_random_page(rng, doc_id):
    words = rng.choices(WORDS, k=rng.randrange(5, 45)) + [f"rare{rng.randrange(40)}"]
    links = [
        f"[[Category:{name}]]"
        for name in rng.sample([*CATEGORY_PARENTS][:8], rng.randrange(3))
    ]
    edited_at = f"2012-0{rng.randint(1, 2)}-0{rng.randint(1, 2)}T23:30:00Z"
    return page(
        doc_id,
        " ".join(words + links),
        timestamp=edited_at,
        author=rng.choice(["bot", "a"]),
    )


def _make_chunks(rng, records):
    lines = "\n".join(records).split("\n")
    offsets = [0, 3, 4, 5, 400, 405, 700, len(lines)]
    files = {
        f"all-xa{c}": lines[a:b] for c, a, b in zip("abcdefg", offsets, offsets[1:])
    }
    files["other-xaa"] = ["<page>never closed"]
    files["other-xac"] = ["<page><id>5</id></page><page>a", "b"]
    files["other-xad"] = ["c</page> stray</page>"]
    files["_hidden é+%41.gz"] = [
        'head</page><<page><id>9</id></page><page draft="yes">x</page>'
    ]
    files["marked.xml"] = ["﻿<page><id>6</id></page>"]
    files["no-tags"] = [""]
    rows = [
        (name, 40_000 * start - 100_000, "\n".join(content[start : start + 4]))
        for name, content in files.items()
        for start in range(0, len(content), 4)
    ]
    return rng.sample(rows, len(rows))


def _make_updates(rng):
    records = [
        _make_random_page(rng, 9 if i % 3 == 0 else 3 * i + 1) for i in range(70)
    ] + EDGE_CASE_RECORDS
    late_cutoff = datetime(2012, 2, 2, 0, 30)
    rows = [
        (i, late_cutoff + timedelta(microseconds=i % 2), r)
        for i, r in enumerate(records)
    ]
    return rows + rows[::5] + rows[:2]


def _make_dictionary():
    terms = "the cats running was null 007 café ponies 東 cat runs being".split()
    valid = [f"{i}\t{term}\t{500 - i}" for i, term in enumerate(terms)]
    ambiguous = [
        "20\tthis\t5",
        "21\tthis\t5",
        "90\to'vel\t4",
        "90\tk-52\t4",
        "11\tbeing\t1",
    ]
    malformed = [
        "",
        "17",
        "1 a 2",
        "30\t\t1",
        "31\tx\t1\t2",
        "32\ty\t1\n",
        "1234567890\tz\t1",
    ]
    return [*valid, valid[0], "001\tcats\t0499", '40\t"q \t0', *ambiguous, *malformed]


def _make_bags(rng):
    def make_random_bag():
        terms = rng.sample(range(14), rng.randrange(4, 14))
        return [value for term in terms for value in (term, rng.randint(1, 9))]

    bags = [(5 if i % 3 == 0 else i, make_random_bag()) for i in range(130)]
    bags += [(i, [1, 2, 3, 4]) for i in range(150, 165)] + [(165, [3, 8, 1, 4])]
    bags += [(200, None), (201, []), (202, [9]), (203, [3, 1, 0, 2, 3, 4, 9]), (1, [])]
    bags += [
        (204, [1, 0, 2, -1, 4, 2, 4, -2]),
        (-205, [-1, 3, INT32_MAX, 1]),
        (2**40, [2, INT32_MAX, 2, INT32_MAX]),
    ]
    file_names = ["bags-9", "bags-10", "_é"]
    return [
        (doc_id, rng.choice(file_names), i, pairs)
        for i, (doc_id, pairs) in enumerate(bags)
    ]
