"""DuckDB queries for the page field, author and category jobs."""

from termloom.queries.text_sql import PAGE_TOKENS, stem_tokens, remove_stop_words

# Equivalent to "." in a Java regex, which excludes all line terminators.
NON_NEWLINE_PATTERN = r"[^\n\r\x{85}\x{2028}\x{2029}]"


def extract_between(start_pattern: str, end_pattern: str) -> str:
    """Return a SQL expression extracting the first match between two patterns in ``record``."""
    return f"coalesce(regexp_extract(record, '{start_pattern}({NON_NEWLINE_PATTERN}+?){end_pattern}', 1), '')"


def parse_pages(records_sql: str) -> str:
    """Return SQL that adds the page fields parsed from a query's ``record`` column."""
    return rf"""
    SELECT *,
        list_distinct(list_transform(links, lambda l: nullif(trim(split_part(l, '|', 1), ' '), '')))
            AS names,
        CASE
            WHEN regexp_full_match("timestamp", '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){{2}}Z')
            THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS edit_time
    FROM (
        SELECT *,
            try_cast(regexp_extract(record, '<id>([0-9]+)</id>', 1) AS BIGINT) AS doc_id,
            {extract_between("<title>", "</title>")} AS title,
            {extract_between("<timestamp>", "</timestamp>")} AS "timestamp",
            {extract_between("<username>", "</username>")} AS author,
            regexp_extract_all(coalesce(record, ''), '\[\[Category:({NON_NEWLINE_PATTERN}+?)\]\]', 1) AS links
        FROM ({records_sql}))"""


PAGES = parse_pages("FROM page_records")
CATEGORIES_EXPR = "coalesce(array_to_string(links, chr(10)), '') AS categories"

PAGE_FIELDS = f'SELECT record_id, doc_id, title, "timestamp", author, {CATEGORIES_EXPR} FROM ({PAGES})'
PAGE_IDS = f"SELECT record_id, doc_id FROM ({PAGES})"
PAGE_TITLES = f"SELECT record_id, title FROM ({PAGES})"
PAGE_AUTHORS = f"SELECT record_id, author FROM ({PAGES})"
PAGE_TIMESTAMPS = f'SELECT record_id, "timestamp" FROM ({PAGES})'

CATEGORY_LINKS = f"""
    SELECT record_id, (pos - 1)::INT AS pos, doc_id, link,
        nullif(trim(split_part(link, '|', 1), ' '), '') AS category
    FROM (SELECT *, unnest(links) AS link, generate_subscripts(links, 1) AS pos FROM ({PAGES}))"""

REDIRECT_TARGET = extract_between(r"#REDIRECT \[\[", r"\]\]")
EDIT_FIELDS = f"""
    SELECT record_id,
        {extract_between("<comment>", "</comment>")} AS edit_comment,
        {extract_between("<ip>", "</ip>")} AS editor_ip,
        {REDIRECT_TARGET} AS redirect_target
    FROM page_records"""

RECORD_STATUS = f"""
    SELECT record_id, doc_id,
        CASE WHEN coalesce(record, '') = '' THEN 'missing'
            WHEN NOT (starts_with(record, '<page>') AND ends_with(record, '</page>'))
                THEN 'unframed'
            WHEN doc_id IS NULL THEN 'no_id'
            WHEN len(string_split(record, '<revision>')) > 2 THEN 'multi_revision'
            ELSE 'ok' END AS status,
        count(doc_id) OVER (PARTITION BY doc_id) AS n_same_id
    FROM ({PAGES})"""

LATEST_RECORDS = f"""
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_records
    FROM ({PAGES}) WHERE doc_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY doc_id ORDER BY edit_time DESC NULLS LAST, record_id DESC)"""

LATEST_VERSIONS = f"""
    SELECT doc_id, record_id, title, author, "timestamp", n_records FROM ({LATEST_RECORDS})"""

RESOLVED_REDIRECTS = f"""
    WITH RECURSIVE pages AS MATERIALIZED (
        SELECT doc_id, title, {REDIRECT_TARGET} AS target FROM ({LATEST_RECORDS})),
    titles AS MATERIALIZED (
        SELECT title, min(doc_id) AS id, arg_min(target, doc_id) AS onward
        FROM pages GROUP BY title),
    walks(doc_id, seen, target) AS (
        SELECT doc_id, [doc_id], target FROM pages
        UNION ALL
        SELECT doc_id, list_append(seen, id), onward FROM walks JOIN titles ON title = target
        WHERE target <> '' AND NOT list_contains(seen, id)),
    ends AS (
        SELECT doc_id, if(target = '', seen[-1], NULL) AS article_id,
            if(target = '', len(seen) - 1, NULL)::INT AS n_hops,
            CASE WHEN target = '' THEN if(len(seen) = 1, 'article', 'resolved')
                WHEN target IN (SELECT title FROM titles) THEN 'loop' ELSE 'broken' END AS status
        FROM walks QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY doc_id))
    SELECT doc_id, title, status, article_id, n_hops,
        if(status = 'article', count(*) OVER (PARTITION BY article_id) - 1, 0) AS n_redirects
    FROM pages JOIN ends USING (doc_id)"""

AUTHOR_ACTIVITY = f"""
    SELECT author, coalesce(strftime(edit_time, '%Y-%m'), '') AS edit_month,
        count(*) AS n_records, count(DISTINCT doc_id) AS n_pages,
        sum(len(tokens))::BIGINT AS n_tokens, len(list_distinct(flatten(list(tokens)))) AS n_terms
    FROM ({parse_pages(PAGE_TOKENS)}) GROUP BY ALL"""

CATEGORY_MEMBERSHIPS = (
    f"SELECT record_id, doc_id, author, title, unnest(names) AS category FROM ({PAGES})"
)

CATEGORY_SIZES = f"""
    SELECT category, count(*) AS n_records, count(DISTINCT doc_id) AS n_pages,
        count(DISTINCT nullif(author, '')) AS n_authors
    FROM ({CATEGORY_MEMBERSHIPS}) GROUP BY ALL"""

CATEGORY_TOP_TERMS = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM ({CATEGORY_MEMBERSHIPS})),
    held AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS df
        FROM (
            SELECT record_id, unnest(list_distinct(tokens)) AS term
            FROM ({remove_stop_words(stem_tokens(PAGE_TOKENS))}))),
    counted AS (
        SELECT category, term, n, df, count(*) AS n_docs,
            (SELECT count(*) FROM page_records) AS total
        FROM members JOIN held USING (record_id) GROUP BY category, term, n, df),
    scored AS (
        SELECT *, n_docs * ln(n_docs * total / (n * df)) AS score
        FROM counted WHERE n_docs >= 2 AND n_docs * total > n * df)
    SELECT category,
        (row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC, term))::INT
            AS term_rank,
        term, n_docs, score
    FROM scored QUALIFY term_rank <= 10"""

CATEGORY_OVERLAP = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM ({CATEGORY_MEMBERSHIPS}))
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_records,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM members a JOIN members b ON a.record_id = b.record_id AND a.category < b.category
    GROUP BY a.category, b.category, a.n, b.n"""

CATEGORY_ANCESTORS = f"""
    WITH RECURSIVE parents AS MATERIALIZED (
        SELECT DISTINCT substr(title, 10) AS child, category AS parent
        FROM ({CATEGORY_MEMBERSHIPS}) WHERE title LIKE 'Category:_%'),
    paths(category, ancestor, distance) AS (
        SELECT child, parent, 1 FROM parents
        UNION
        SELECT category, parent, distance + 1 FROM paths JOIN parents ON ancestor = child
        WHERE distance < (SELECT count(*) FROM parents))
    SELECT category, ancestor, min(distance) AS distance
    FROM paths WHERE category <> ancestor GROUP BY ALL"""

TOP_CATEGORIES = f"""
    WITH above AS MATERIALIZED ({CATEGORY_ANCESTORS}),
    members AS ({CATEGORY_MEMBERSHIPS}),
    reached AS (
        SELECT record_id, category AS top, 0 AS steps FROM members
        UNION ALL
        SELECT record_id, ancestor, distance FROM members JOIN above USING (category)),
    tops AS (FROM reached WHERE top NOT IN (SELECT category FROM above))
    SELECT record_id, first(top ORDER BY steps, top) AS top_category, min(steps) AS distance,
        count(DISTINCT top) AS n_top_categories
    FROM page_records LEFT JOIN tops USING (record_id) GROUP BY record_id"""
