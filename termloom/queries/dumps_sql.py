"""DuckDB queries for the dump file jobs. Each file is loaded as a single string."""

from termloom.queries.features_sql import encoded
from termloom.queries.matrices_sql import pair_rows
from termloom.queries.records_sql import CATEGORIES_EXPR, parse_pages
from termloom.queries.text_sql import (
    join_with_spaces,
    tokenize,
    build_analyzer_variants,
)

FILES = """
    SELECT file_name, string_agg(body || chr(10), '' ORDER BY chunk_no) AS content
    FROM dump_chunks GROUP BY file_name"""


def framed_records(files_sql: str, tag: str) -> str:
    """Build SQL that extracts ``(file_name, end_offset, record)`` for each ``tag`` record."""
    return f"""
    WITH pieces AS (
        SELECT file_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
        FROM (SELECT file_name, string_split(content, '<{tag}>') AS parts FROM ({files_sql}))),
    placed AS (
        SELECT *, split_part(piece, '</{tag}>', 1) || '</{tag}>' AS rest,
            sum(strlen(piece)) OVER (PARTITION BY file_name ORDER BY piece_no) - strlen(piece)
                + (piece_no - 1) * strlen('<{tag}>') AS start_offset
        FROM pieces)
    SELECT file_name, (start_offset + strlen(rest))::BIGINT AS end_offset,
        '<{tag}>' || rest AS record
    FROM placed WHERE piece_no > 1 AND contains(piece, '</{tag}>')"""


def last_pages(tokens_sql: str) -> str:
    """Build SQL that returns ``(doc_id, pairs)`` for the last page with each id.

    The vocabulary is built from the input pages.
    """
    return f"""
    SELECT doc_id, arg_max(bag, record_id) AS pairs
    FROM ({encoded(tokens_sql)}) WHERE doc_id IS NOT NULL GROUP BY doc_id"""


TAGGED_RECORDS = " UNION ALL ".join(
    f"SELECT '{tag}' AS tag, * FROM ({framed_records(FILES, tag)})"
    for tag in ("page", "revision")
)

SKIPPED_TEXT = rf"""
    WITH pieces AS (
        SELECT file_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
        FROM (SELECT file_name, string_split(content, '<page>') AS parts FROM ({FILES}))),
    left_out AS (
        SELECT *, piece_no > 1 AND NOT contains(piece, '</page>') AS is_unclosed,
            sum(strlen(piece)) OVER (PARTITION BY file_name ORDER BY piece_no)
                + (piece_no - 1) * strlen('<page>') AS end_offset,
            CASE WHEN piece_no = 1 THEN piece WHEN is_unclosed THEN '<page>' || piece
                ELSE regexp_replace(piece, '(?s)^.*?</page>', '') END AS stretch
        FROM pieces)
    SELECT file_name, (end_offset - strlen(stretch))::BIGINT AS start_offset,
        CASE WHEN is_unclosed THEN 'unclosed' WHEN contains(stretch, '</page>') THEN 'unopened'
            ELSE 'between' END AS reason,
        if(piece_no = 1, regexp_replace(stretch, '^\x{{FEFF}}', ''), stretch) AS text
    FROM left_out WHERE regexp_matches(text, '[^ \t\r\n]')"""

RAW_PAGES = f"SELECT file_name, record FROM ({framed_records(FILES, 'page')})"

PARSED_PAGES = parse_pages(f"""
    SELECT *, row_number() OVER (ORDER BY file_name, end_offset) AS record_id
    FROM ({framed_records(FILES, "page")})""")

DUMP_PAGES = f"""
    SELECT file_name, doc_id, title, "timestamp", author, {CATEGORIES_EXPR}, record AS text
    FROM ({PARSED_PAGES})"""

REVISION_COUNTS = f"""
    SELECT count(*) AS n_pages,
        count(*) FILTER (len(string_split(record, '<revision>')) > 2) AS n_multi_revision
    FROM ({RAW_PAGES})"""

FILE_AUDIT = f"""
    SELECT file_name, strlen(content) AS n_bytes,
        len(string_split(content, '<page>')) - 1 AS n_start_tags,
        len(string_split(content, '</page>')) - 1 AS n_end_tags,
        len(list_filter(tags, lambda tag, i: tag = '<page>' AND tags[i + 1] = '</page>'))
            AS n_pages,
        coalesce(tags[1] = '</page>', false) AS cut_head,
        coalesce(tags[-1] = '<page>', false) AS cut_tail
    FROM (SELECT *, regexp_extract_all(content, '</?page>') AS tags FROM ({FILES}))"""

EXPORTS = """
    SELECT export AS file_name, string_agg(content, '' ORDER BY name) AS content
    FROM split_files GROUP BY export"""

CUT_PAGES = f"""
    WITH split_files AS MATERIALIZED (
        SELECT file_name AS name, file_name[:-5] AS export, content,
            sum(strlen(content)) OVER (PARTITION BY file_name[:-5] ORDER BY file_name) AS ends_at
        FROM ({FILES}) WHERE regexp_matches(file_name, '-x[a-z][a-z]$'))
    SELECT min(name) AS first_file, max(name) AS last_file, doc_id, record
    FROM ({parse_pages(framed_records(EXPORTS, "page"))}) JOIN split_files ON export = file_name
        AND ends_at > end_offset - strlen(record) AND ends_at - strlen(content) < end_offset
    GROUP BY export, end_offset, doc_id, record HAVING count(*) > 1"""

SPLIT_PAGES = f"""
    WITH pages AS (
        FROM ({framed_records(FILES, "page")})
        UNION ALL SELECT first_file, NULL, record FROM ({CUT_PAGES})),
    placed AS (
        SELECT record, strlen(record) + 1 AS n_bytes,
            sum(n_bytes) OVER (ORDER BY file_name, end_offset NULLS LAST) - n_bytes AS start,
            sum(n_bytes) OVER () AS total
        FROM pages),
    dealt AS (SELECT *, (20 * start // total)::INT AS number FROM placed)
    SELECT 'xa' || chr(97 + number) AS file_name,
        (start - min(start) OVER (PARTITION BY number) + n_bytes - 1)::BIGINT AS end_offset,
        doc_id, record
    FROM ({parse_pages("FROM dealt")})"""

VARIANT_TOKENS = build_analyzer_variants(tokenize(PARSED_PAGES))

VARIANT_FEATURES = " UNION ALL ".join(
    f"""
    SELECT '{variant}' AS variant, doc_id, {join_with_spaces("ids")} AS term_ids, {join_with_spaces("bag")} AS pairs,
        vocabulary_size
    FROM ({encoded(tokens_sql)}) WHERE doc_id IS NOT NULL"""
    for variant, tokens_sql in VARIANT_TOKENS.items()
)

DUMP_MATRIX = f"""
    WITH last_bags AS MATERIALIZED ({last_pages(VARIANT_TOKENS["default"])})
    SELECT doc_id, coalesce(string_agg(term_id || ':' || tf, ' ' ORDER BY term_id), '') AS cells,
        count(term_id) AS n_terms, coalesce(sum(tf), 0)::BIGINT AS total
    FROM last_bags LEFT JOIN ({pair_rows("FROM last_bags")}) USING (doc_id) GROUP BY doc_id"""
