"""DuckDB queries for the incremental jobs. Each query recomputes its result from scratch."""

from termloom.queries.dumps_sql import PARSED_PAGES
from termloom.queries.features_sql import SAVED_VOCABULARY, encoded
from termloom.queries.matrices_sql import (
    DOCUMENTS,
    LAST_BAGS,
    MATRIX_ROWS,
    POSITIVE_CELLS,
    pair_rows,
)
from termloom.queries.models_sql import START_CENTROIDS, nearest_centroids
from termloom.queries.records_sql import LATEST_RECORDS, parse_pages
from termloom.queries.text_sql import (
    PAGE_TOKENS,
    count_term_frequencies,
    join_with_spaces,
    tokenize,
)

PARSED_UPDATES = parse_pages(
    "SELECT DISTINCT *, update_id AS record_id FROM page_updates"
)

MERGED_RECORDS = f"""
    SELECT doc_id, title, author, "timestamp", update_id,
        CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bool_or(update_id IS NULL) OVER (PARTITION BY doc_id) THEN 'updated'
            ELSE 'inserted' END AS action,
        doc_id AS record_id, record
    FROM (FROM ({LATEST_RECORDS}) UNION ALL BY NAME FROM ({PARSED_UPDATES})) WHERE doc_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY doc_id ORDER BY edit_time DESC NULLS LAST, update_id DESC NULLS LAST)"""

MERGED_PAGES = f"SELECT * EXCLUDE (record_id, record) FROM ({MERGED_RECORDS})"

FREQUENCY_CHANGES = f"""
    SELECT term, coalesce(earlier.df, 0) AS df_before, coalesce(later.df, 0) AS df_after,
        CASE WHEN df_before > 50 THEN if(df_after > 50, 'stayed', 'left')
            ELSE if(df_after > 50, 'entered', 'outside') END AS status
    FROM ({count_term_frequencies(tokenize(LATEST_RECORDS))}) earlier
    FULL JOIN ({count_term_frequencies(tokenize(MERGED_RECORDS))}) later USING (term)"""

REFRESHED_BAGS = f"""
    SELECT doc_id, {join_with_spaces("later.bag")} AS pairs, later.bag IS DISTINCT FROM earlier.bag AS changed
    FROM ({encoded(tokenize(MERGED_RECORDS), SAVED_VOCABULARY)}) later
    LEFT JOIN ({encoded(tokenize(LATEST_RECORDS), SAVED_VOCABULARY)}) earlier USING (doc_id)"""

INGESTED_PAGES = f"""
    SELECT file_name, doc_id, title, "timestamp", author, strlen(record) AS n_bytes
    FROM ({PARSED_PAGES})"""

PUBLISHED_TERMS = f"SELECT * FROM ({count_term_frequencies(PAGE_TOKENS)}) WHERE df > 50"

ENCODED_UPDATES = encoded(tokenize(PARSED_UPDATES), SAVED_VOCABULARY)

UPDATE_BAGS = f"""
    SELECT update_id, doc_id, {join_with_spaces("bag")} AS pairs, len(tokens) - len(ids) AS n_unknown
    FROM ({ENCODED_UPDATES}) WHERE doc_id IS NOT NULL"""

CURRENT_MATRIX = f"""
    SELECT doc_id, file_name, row_no, cells
    FROM ({LAST_BAGS}) JOIN ({MATRIX_ROWS}) USING (doc_id)"""

DAILY_COVERAGE = f"""
    SELECT strftime(edit_time, '%Y-%m-%d') AS edit_day, count(*) AS n_updates,
        count(*) FILTER (received_at > edit_time + INTERVAL 1 HOUR) AS n_late,
        sum(len(tokens))::BIGINT AS n_tokens, sum(len(tokens) - len(ids))::BIGINT AS n_unknown
    FROM ({ENCODED_UPDATES}) WHERE edit_time IS NOT NULL GROUP BY ALL"""

UPDATE_ASSIGNMENTS = f"""
    WITH arrivals AS MATERIALIZED (
        SELECT update_id, doc_id, bag AS pairs
        FROM ({ENCODED_UPDATES}) WHERE doc_id IS NOT NULL),
    unscaled AS (
        SELECT update_id AS doc_id, term_id,
            tf * ln((SELECT count(*) FROM ({DOCUMENTS})) / df) AS raw
        FROM ({pair_rows("FROM arrivals")})
        JOIN (SELECT DISTINCT term_id, df FROM ({POSITIVE_CELLS})) USING (term_id)),
    vectors AS (
        SELECT doc_id, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight
        FROM unscaled WHERE raw > 0),
    centroids AS ({START_CENTROIDS})
    SELECT update_id, arrivals.doc_id, cluster_id, similarity
    FROM arrivals LEFT JOIN ({nearest_centroids("vectors", "centroids")}) best ON best.doc_id = update_id"""
