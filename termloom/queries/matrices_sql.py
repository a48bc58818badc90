"""DuckDB SQL for the jobs over encoded documents, bags of words and the document-term matrix."""

from termloom.functions.text import STOP_WORDS
from termloom.queries.features_sql import SAVED_VOCABULARY
from termloom.queries.matrices import SEARCHES
from termloom.queries.text_sql import VOCABULARY, join_with_spaces, stem_terms, tokenize


def pair_rows(bags_sql: str) -> str:
    """Build SQL that explodes the ``pairs`` column of ``bags_sql`` into one row per pair."""
    return f"""
    SELECT * EXCLUDE (pairs),
        pairs[2 * pair_no + 1] AS term_id, pairs[2 * pair_no + 2]::BIGINT AS tf
    FROM (SELECT *, unnest(range(len(pairs) // 2))::INT AS pair_no FROM ({bags_sql}))"""


ENCODED_DOCUMENTS = f"""
    SELECT record_id, doc_id, {join_with_spaces("e.term_ids")} AS term_ids,
        coalesce(len(e.term_ids), 0) AS n_ids
    FROM encoded_docs e"""

STORED_BAGS = f"SELECT doc_id, file_name, row_no, {join_with_spaces('pairs')} AS pairs FROM stored_bags"
STORED_PAIRS = pair_rows("FROM stored_bags")

TERM_COUNTS = """
    SELECT *, count(*) AS tf
    FROM (SELECT record_id, doc_id, unnest(term_ids) AS term_id FROM encoded_docs) GROUP BY ALL"""

BAGS_OF_ENCODED = f"""
    SELECT record_id, doc_id,
        coalesce(string_agg(term_id || ' ' || tf, ' ' ORDER BY term_id), '') AS pairs,
        count(term_id) AS n_terms
    FROM encoded_docs LEFT JOIN ({TERM_COUNTS}) USING (record_id, doc_id) GROUP BY ALL"""

LAST_BAGS = """
    SELECT *, count(*) OVER (PARTITION BY doc_id) - 1 AS n_replaced FROM stored_bags
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY file_name DESC, row_no DESC) = 1"""

COMPACTED_BAGS = (
    f"SELECT * REPLACE ({join_with_spaces('pairs')} AS pairs) FROM ({LAST_BAGS})"
)

DOCUMENTS = "SELECT DISTINCT doc_id FROM stored_bags"
CELLS = f"SELECT doc_id, term_id, sum(tf)::BIGINT AS tf FROM ({pair_rows(LAST_BAGS)}) GROUP BY ALL"
POSITIVE_CELLS = (
    f"SELECT *, count(*) OVER (PARTITION BY term_id) AS df FROM ({CELLS}) WHERE tf > 0"
)

MATRIX_ROWS = f"""
    SELECT doc_id, coalesce(string_agg(term_id || ':' || tf, ' ' ORDER BY term_id), '') AS cells,
        count(term_id) AS n_terms, coalesce(sum(tf), 0)::BIGINT AS total
    FROM ({DOCUMENTS}) LEFT JOIN ({CELLS}) USING (doc_id) GROUP BY doc_id"""

REPLACED_BAGS = f"""
    WITH replaced AS (
        SELECT DISTINCT * FROM stored_bags ANTI JOIN ({LAST_BAGS}) USING (file_name, row_no)),
    terms AS (
        SELECT file_name, row_no, term_id, sum(tf) AS tf,
            bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
        FROM (
            SELECT file_name, row_no, term_id, -tf AS tf, true AS is_old
            FROM ({pair_rows("FROM replaced")})
            UNION ALL
            SELECT file_name, row_no, term_id, tf, false
            FROM replaced JOIN ({CELLS}) USING (doc_id))
        GROUP BY ALL),
    compared AS (
        SELECT doc_id, file_name, row_no, count(*) FILTER (in_old AND in_new) AS n_shared,
            count(*) FILTER (NOT in_new) AS n_lost, count(*) FILTER (NOT in_old) AS n_gained,
            coalesce(string_agg(term_id || ':' || tf, ' ' ORDER BY term_id) FILTER (tf != 0), '')
                AS delta
        FROM replaced LEFT JOIN terms USING (file_name, row_no) GROUP BY ALL)
    SELECT *, CASE
        WHEN delta = '' THEN 'same' WHEN n_shared + n_gained = 0 THEN 'emptied'
        WHEN n_shared < least(n_lost, n_gained) THEN 'unrelated' ELSE 'edited' END AS kind
    FROM compared"""

MATRIX_SIZE = """
    SELECT count(DISTINCT file_name) AS n_files, count(*) AS n_bags,
        count(DISTINCT doc_id) AS n_docs
    FROM stored_bags"""

INVALID_BAGS = f"""
    SELECT * FROM (
        SELECT file_name, row_no, doc_id, pairs IS NULL AS null_list,
            coalesce(len(pairs) % 2 = 1, false) AS odd_length,
            count(term_id) - count(DISTINCT term_id) AS n_repeated,
            count(*) FILTER (tf < 1) AS n_bad_counts, count(term_id) - count(term) AS n_unknown
        FROM stored_bags LEFT JOIN ({STORED_PAIRS}) USING (file_name, row_no, doc_id)
        LEFT JOIN ({SAVED_VOCABULARY}) USING (term_id) GROUP BY ALL)
    WHERE null_list OR odd_length OR n_repeated + n_bad_counts + n_unknown > 0"""

RETAINED_CELLS_AS_BAGS = f"""
    SELECT doc_id, coalesce(string_agg(new_id || ' ' || tf, ' ' ORDER BY new_id), '') AS pairs,
        count(new_id) AS n_terms
    FROM ({DOCUMENTS}) LEFT JOIN kept USING (doc_id) GROUP BY doc_id"""

REMAPPED_BAGS = f"""
    WITH kept AS (
        SELECT doc_id, tf, dense_rank() OVER (ORDER BY cells.df DESC, term) - 1 AS new_id
        FROM ({POSITIVE_CELLS}) cells JOIN ({SAVED_VOCABULARY}) USING (term_id)
        WHERE cells.df > 50 AND term NOT IN {STOP_WORDS})
    {RETAINED_CELLS_AS_BAGS}"""

STEMMED_BAGS = f"""
    WITH stems AS MATERIALIZED ({stem_terms(SAVED_VOCABULARY)}),
    merged AS (
        SELECT doc_id, stem, sum(tf) AS tf, count(*) OVER (PARTITION BY stem) AS holders
        FROM ({POSITIVE_CELLS}) JOIN ({SAVED_VOCABULARY}) USING (term_id) JOIN stems USING (term)
        GROUP BY doc_id, stem),
    kept AS (
        SELECT doc_id, tf, dense_rank() OVER (ORDER BY holders DESC, stem) - 1 AS new_id
        FROM merged WHERE holders > 50 AND stem NOT IN {STOP_WORDS})
    {RETAINED_CELLS_AS_BAGS}"""

MIGRATED_BAGS = f"""
    WITH kept AS (
        SELECT doc_id, tf, fresh.term_id AS new_id
        FROM ({POSITIVE_CELLS}) JOIN ({SAVED_VOCABULARY}) USING (term_id)
        JOIN ({VOCABULARY}) fresh USING (term))
    {RETAINED_CELLS_AS_BAGS}"""

INVERTED_INDEX = f"""
    SELECT term_id, block_no, string_agg(doc_id || ':' || tf, ' ' ORDER BY doc_id) AS postings,
        count(*) AS n_docs, df
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY term_id ORDER BY doc_id) - 1) // 1000 AS block_no
        FROM ({POSITIVE_CELLS}))
    GROUP BY ALL"""

MATRIX_TRIPLES = f"""
    SELECT row_index, term_id, doc_id, tf
    FROM (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS row_index FROM ({DOCUMENTS}))
    JOIN ({CELLS}) USING (doc_id) WHERE tf <> 0"""

TFIDF_WEIGHTS = f"""
    SELECT doc_id, term_id, tf, df,
        coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)), 0), 0) AS weight
    FROM (
        SELECT *, tf * ln((SELECT count(*) FROM ({DOCUMENTS})) / df) AS raw
        FROM ({POSITIVE_CELLS}))"""

SEARCH_TEXTS = f"""
    SELECT unnest(texts) AS record, generate_subscripts(texts, 1)::INT AS search_id
    FROM (SELECT {list(SEARCHES)} AS texts)"""

SEARCH_RESULTS = f"""
    WITH weights AS MATERIALIZED ({TFIDF_WEIGHTS}),
    asked AS (
        SELECT search_id, term_id, sum(ln((SELECT count(*) FROM ({DOCUMENTS})) / df)) AS raw
        FROM (SELECT search_id, unnest(tokens) AS term FROM ({tokenize(SEARCH_TEXTS)}))
        JOIN (SELECT term, term_id FROM ({SAVED_VOCABULARY})) USING (term)
        JOIN (SELECT DISTINCT term_id, df FROM weights) USING (term_id)
        GROUP BY search_id, term_id HAVING raw > 0),
    units AS (
        SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY search_id)) AS unit FROM asked),
    scores AS (
        SELECT search_id, doc_id, sum(unit * weight) AS similarity
        FROM units JOIN weights USING (term_id) GROUP BY ALL)
    SELECT search_id,
        (row_number() OVER (
            PARTITION BY search_id ORDER BY round(similarity, 9) DESC, doc_id))::INT AS doc_rank,
        doc_id, similarity
    FROM scores QUALIFY doc_rank <= 10"""

DOCUMENT_TOP_TERMS = f"""
    SELECT doc_id,
        (row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term_id))::INT
            AS term_rank,
        term_id, term, weight
    FROM ({TFIDF_WEIGHTS}) LEFT JOIN ({SAVED_VOCABULARY}) USING (term_id)
    WHERE weight > 0 QUALIFY term_rank <= 5"""

TERM_PAIRS = """
    WITH places AS (
        SELECT record_id, unnest(term_ids) AS id, generate_subscripts(term_ids, 1) AS place
        FROM encoded_docs),
    ahead AS (SELECT record_id, id, unnest([place + 1, place + 2]) AS place FROM places),
    counted AS (
        SELECT least(a.id, b.id) AS term_a, greatest(a.id, b.id) AS term_b, count(*) AS n
        FROM ahead a JOIN places b USING (record_id, place) WHERE a.id <> b.id GROUP BY ALL),
    margins AS (
        SELECT id, sum(n) AS margin FROM (SELECT unnest([term_a, term_b]) AS id, n FROM counted)
        GROUP BY id)
    SELECT term_a, term_b, n AS n_occurrences,
        ln(2 * (SELECT sum(n) FROM counted) * n / (a.margin * b.margin)) AS pmi
    FROM counted JOIN margins a ON a.id = term_a JOIN margins b ON b.id = term_b WHERE n >= 5"""

EXAMPLES = f"""
    SELECT DISTINCT doc_id, category FROM doc_categories JOIN ({DOCUMENTS}) USING (doc_id)
    WHERE category IS NOT NULL"""

INDICATIVE_TERMS = f"""
    WITH examples AS (SELECT *, count(*) OVER (PARTITION BY category) AS members FROM ({EXAMPLES})),
    held AS (
        SELECT doc_id, term_id, count(*) OVER (PARTITION BY term_id) AS holders
        FROM ({POSITIVE_CELLS}) WHERE doc_id IN (SELECT doc_id FROM examples)),
    corners AS (
        SELECT category, term_id, count(*)::DOUBLE AS a, holders - a AS b, members - a AS c,
            (SELECT count(DISTINCT doc_id) FROM examples) - a - b - c AS d
        FROM examples JOIN held USING (doc_id) GROUP BY category, term_id, holders, members),
    scored AS (
        SELECT *, (a + b + c + d) * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d))
            AS chi_square
        FROM corners WHERE a * d > b * c)
    SELECT category,
        (row_number() OVER (PARTITION BY category ORDER BY round(chi_square, 6) DESC, term_id))::INT
            AS term_rank,
        term_id, a::BIGINT AS n_docs, chi_square
    FROM scored QUALIFY term_rank <= 50"""

DENSE_VECTORS = """
    SELECT vec_id, list_transform(coalesce(vec, []), lambda x: if(x = 0, 0, x)) AS elements
    FROM dense_vectors"""

VECTOR_ORDER = f"""
    SELECT vec_id, row_number() OVER (ORDER BY len(elements), elements, vec_id) - 1 AS sort_rank,
        len(elements)::INT AS n_elements
    FROM ({DENSE_VECTORS})"""

VECTOR_GROUPS = f"""
    SELECT min(vec_id) AS vec_id, count(*) AS n_vectors, len(elements)::INT AS n_elements
    FROM ({DENSE_VECTORS}) GROUP BY elements"""
