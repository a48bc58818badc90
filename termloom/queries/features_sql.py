"""DuckDB queries for the jobs that build, validate and apply dictionaries."""

from termloom.queries.records_sql import PAGES
from termloom.queries.text_sql import (
    DOCUMENT_FREQUENCIES,
    VOCABULARY,
    join_with_spaces,
    explode_tokens,
    tokenize,
    build_vocabulary,
)


def encoded(tokens_sql: str, vocabulary_sql: str | None = None) -> str:
    """Build SQL that encodes tokenized rows, adding ``known``, ``ids`` and ``bag`` columns.

    If ``vocabulary_sql`` is omitted, the vocabulary is built from the input rows.
    """
    return f"""
    WITH corpus AS MATERIALIZED ({tokens_sql}),
    entries AS MATERIALIZED ({vocabulary_sql or build_vocabulary("FROM corpus")}),
    hits AS (FROM ({explode_tokens("FROM corpus")}) JOIN entries USING (term)),
    sequences AS (
        SELECT record_id, list(term ORDER BY place) AS terms, list(term_id ORDER BY place) AS codes
        FROM hits GROUP BY record_id),
    counts AS (
        SELECT record_id, flatten(list([term_id, tf] ORDER BY term_id)) AS flat
        FROM (SELECT record_id, term_id, count(*) AS tf FROM hits GROUP BY ALL) GROUP BY record_id)
    SELECT corpus.*, coalesce(terms, []) AS known, coalesce(codes, []) AS ids,
        coalesce(flat, []) AS bag, (SELECT count(*) FROM entries) AS vocabulary_size
    FROM corpus LEFT JOIN sequences USING (record_id) LEFT JOIN counts USING (record_id)"""


def stored_sequences(tokens_sql: str, vocabulary_sql: str | None = None) -> str:
    """Build SQL that returns the term id sequence of each row with a page id."""
    return f"""
    SELECT record_id, doc_id, {join_with_spaces("ids")} AS term_ids, len(ids) AS n_ids
    FROM ({encoded(tokens_sql, vocabulary_sql)}) WHERE doc_id IS NOT NULL"""


WELL_FORMED_ENTRIES = """
    SELECT DISTINCT try_cast(part[1] AS INT) AS term_id, part[2] AS term,
        try_cast(part[3] AS BIGINT) AS df
    FROM (SELECT string_split(line, chr(9)) AS part FROM dictionary_lines)
    WHERE len(part) = 3 AND part[2] <> ''
        AND regexp_full_match(part[1], '[0-9]{1,9}')
        AND regexp_full_match(part[3], '[0-9]{1,18}')"""

SAVED_VOCABULARY = f"""
    SELECT * FROM ({WELL_FORMED_ENTRIES})
    QUALIFY count(*) OVER (PARTITION BY term_id) = 1 AND count(*) OVER (PARTITION BY term) = 1"""

CLEAN_LINES = (
    f"SELECT concat_ws(chr(9), term_id, term, df) AS line FROM ({SAVED_VOCABULARY})"
)

OWN_ENCODING = stored_sequences(tokenize(PAGES))
SAVED_ENCODING = stored_sequences(tokenize(PAGES), SAVED_VOCABULARY)
WORD_PAIR_ENCODING = stored_sequences(f"""
    SELECT * REPLACE (
        list_transform(tokens[2:], lambda word, i: tokens[i] || '+' || word) AS tokens)
    FROM ({tokenize(PAGES)})""")

BODY = """
    regexp_extract(record, '<text[^<>]*>([^<]*)</text>', 1)
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&apos;', '''')
        .replace('&amp;', '&')"""

BODY_BAGS = f"""
    SELECT record_id, doc_id, len(tokens) AS n_tokens, {join_with_spaces("bag")} AS pairs
    FROM ({encoded(tokenize(PAGES, BODY))}) WHERE doc_id IS NOT NULL"""

DOCUMENT_TERM_COUNTS = f"""
    WITH corpus AS MATERIALIZED (
        {tokenize("SELECT doc_id AS record_id, text FROM documents", "text")})
    SELECT record_id AS doc_id, term_id, term, count(*) AS tf, df
    FROM ({explode_tokens("FROM corpus")}) JOIN ({build_vocabulary("FROM corpus")}) USING (term)
    GROUP BY ALL"""

FREQUENCIES_BY_ID = f"""
    WITH found AS (
        SELECT term_id, count(DISTINCT record_id) AS n
        FROM (SELECT record_id, unnest(term_ids) AS term_id FROM encoded_docs) GROUP BY term_id)
    SELECT term_id, term, saved.df AS saved_df, coalesce(n, 0) AS df
    FROM ({SAVED_VOCABULARY}) saved FULL JOIN found USING (term_id)"""

KNOWN_TOKENS = f"""
    SELECT record_id, {join_with_spaces("known")} AS tokens, len(known) AS n_known,
        len(e.tokens) - len(known) AS n_unknown, len(known) / nullif(len(e.tokens), 0) AS coverage
    FROM ({encoded(tokenize(PAGES), SAVED_VOCABULARY)}) e"""

DECODED_DOCUMENTS = f"""
    WITH places AS (
        SELECT record_id, unnest(term_ids) AS term_id, generate_subscripts(term_ids, 1) AS place
        FROM encoded_docs)
    SELECT record_id, doc_id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS tokens,
        count(place) - count(term) AS n_unknown
    FROM encoded_docs LEFT JOIN places USING (record_id)
    LEFT JOIN ({SAVED_VOCABULARY}) USING (term_id) GROUP BY record_id, doc_id"""

VOCABULARY_DRIFT = f"""
    SELECT term,
        CASE WHEN saved.df IS NULL THEN 'new' WHEN fresh.df IS NULL THEN 'gone' ELSE 'kept' END
            AS status,
        saved.term_id AS old_id, fresh.term_id AS new_id, saved.df AS old_df,
        coalesce(counted.df, 0) AS current_df
    FROM ({SAVED_VOCABULARY}) saved FULL JOIN ({VOCABULARY}) fresh USING (term)
    LEFT JOIN ({DOCUMENT_FREQUENCIES}) counted USING (term)"""

EXTENDED_DICTIONARY = f"""
    SELECT *, false AS added FROM ({SAVED_VOCABULARY})
    UNION ALL
    SELECT ((SELECT coalesce(max(term_id), -1) FROM ({WELL_FORMED_ENTRIES}))
        + row_number() OVER (ORDER BY df DESC, term))::INT, term, df, true
    FROM ({VOCABULARY}) WHERE term NOT IN (SELECT term FROM ({SAVED_VOCABULARY}))"""
