"""Small synthetic test corpora. All texts are generated from random syllables."""

import random
import zlib

import duckdb
import pyarrow as pa

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest key score shard slot topic node component size position target cell label words"
    " selected probability n_tokens _metadata part failed first good ids runs start period"
).split()
SYLLABLES = "ba ko ri tu me sa lo ni pe du fa gi".split()
# Null, empty, whitespace-only and single-word texts.
BLANK_TEXTS = [None, "", " \t\r\n", "x"]


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text, positions, prefix="edit"):
    """Replace the words at the given positions with ``<prefix><position>``."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def fold_of(doc_id):
    """Return the fold (0-4) that a document id hashes to."""
    return zlib.crc32(str(doc_id).encode()) % 5


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, adding conflicting columns."""
    padded = [(*row, *[None] * (4 - len(row)), *CONFLICTING_COLUMNS) for row in rows]
    return make_df(
        spark,
        padded,
        DOCUMENT_SCHEMA + "".join(f", {name} string" for name in CONFLICTING_COLUMNS),
    )


def run_reference_sql(data_dir, statement):
    """Run a DuckDB statement against the documents, labels and embeddings in a data directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))
