"""DuckDB queries for the jobs that tokenize a corpus and compute term statistics."""

from termloom.functions.stemming import STEP_2, STEP_3, STEP_4
from termloom.functions.text import STOP_WORDS

ALPHANUMERIC_PATTERN = r"[0-9a-z\x{df}-\x{f6}\x{f8}-\x{1fff}\x{ac00}-\x{d7af}]"
TOKEN_PATTERN = rf"{ALPHANUMERIC_PATTERN}+(?:[''.@&]{ALPHANUMERIC_PATTERN}+|[-_/,][0-9]{ALPHANUMERIC_PATTERN}*)*|[\x{{3040}}-\x{{9fff}}]"


def join_with_spaces(array_expr: str) -> str:
    """Return a SQL expression that joins a list's elements with single spaces."""
    return f"coalesce(array_to_string({array_expr}, ' '), '')"


def tokenize(documents_sql: str, text: str = "record") -> str:
    """Return SQL that adds ``tokens`` by applying the default analyzer to expression ``text``."""
    plain_text = rf"regexp_replace(coalesce({text}, ''), '</?[A-Za-z][^<>]*>|\[\[:?Category:', ' ', 'g')"
    # DuckDB lowercases per character, which mishandles final sigma and the dotted capital I.
    sigma_normalized = rf"regexp_replace({plain_text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    normalized_text = f"replace({sigma_normalized}, 'İ', 'i' || chr(775))"
    return f"SELECT *, regexp_extract_all(lower({normalized_text}), '{TOKEN_PATTERN}') AS tokens FROM ({documents_sql})"


def remove_stop_words(tokens_sql: str) -> str:
    """Return SQL that removes stop words from a query's ``tokens`` column."""
    filtered_tokens = f"list_filter(tokens, lambda token: token NOT IN {STOP_WORDS})"
    return f"SELECT * REPLACE ({filtered_tokens} AS tokens) FROM ({tokens_sql})"


def stem_terms(terms_sql: str) -> str:
    """Return SQL for ``(term, stem)``, applying the Porter steps to a query's ``term`` column."""

    def mark_consonant_y(word: str) -> str:
        return rf"regexp_replace(regexp_replace({word}, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g')"

    def replace_suffix(rules: dict[str, str]) -> str:
        cases = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in rules.items())
        return f"base || CASE suffix {cases} END"

    measure = (
        f"len(regexp_extract_all({mark_consonant_y('base')}, '[aeiouy][^aeiouy]'))"
    )
    has_vowel = f"regexp_matches({mark_consonant_y('base')}, '[aeiouy]')"
    ends_with_cvc = (
        f"regexp_matches({mark_consonant_y('base')}, '[^aeiouy][aeiouy][^aeiouywxY]$')"
    )
    ends_with_double_consonant = f"base[-1] = base[-2] AND regexp_matches({mark_consonant_y('base')}, '[^aeiouylsz]$')"
    steps = {
        "sses|ies|ss|s": "base || CASE suffix WHEN 'ies' THEN 'i' WHEN 's' THEN '' ELSE 'ss' END",
        "eed|ed|ing": f"""CASE WHEN suffix = 'eed' THEN if({measure} > 0, base || 'ee', stem)
            WHEN NOT {has_vowel} THEN stem
            WHEN base[-2:] IN ('at', 'bl', 'iz') THEN base || 'e'
            WHEN {ends_with_double_consonant} THEN base[:-2]
            ELSE if({measure} = 1 AND {ends_with_cvc}, base || 'e', base) END""",
        "y": f"if({has_vowel}, base || 'i', stem)",
        "|".join(STEP_2): f"if({measure} > 0, {replace_suffix(STEP_2)}, stem)",
        "|".join(STEP_3): f"if({measure} > 0, {replace_suffix(STEP_3)}, stem)",
        "|".join(
            STEP_4
        ): f"""if(
            {measure} > 1 AND (suffix <> 'ion' OR base[-1] IN ('s', 't')), base, stem)""",
        "e": f"if({measure} > 1 OR ({measure} = 1 AND NOT {ends_with_cvc}), base, stem)",
        "l": f"if({measure} > 1 AND base[-1] = 'l', base, stem)",
    }
    stems_sql = f"SELECT term, term AS stem FROM ({terms_sql})"
    for suffixes, stem_expr in steps.items():
        stems_sql = f"""
        SELECT term, if(suffix = '' OR length(term) <= 2, stem, {stem_expr}) AS stem
        FROM (
            SELECT *, regexp_extract(stem, '({suffixes})$') AS suffix,
                regexp_replace(stem, '({suffixes})$', '') AS base
            FROM ({stems_sql}))"""
    return stems_sql


def stem_tokens(tokens_sql: str) -> str:
    """Return SQL that stems the ``tokens`` column of a query keyed by ``record_id``."""
    return f"""
    WITH unstemmed AS MATERIALIZED ({tokens_sql}),
    words AS ({explode_tokens("FROM unstemmed")}),
    stems AS MATERIALIZED ({stem_terms("SELECT DISTINCT term FROM words")}),
    lists AS (
        SELECT record_id, list(stem ORDER BY place) AS stem_list
        FROM words JOIN stems USING (term) GROUP BY record_id)
    SELECT unstemmed.* REPLACE (coalesce(stem_list, []) AS tokens)
    FROM unstemmed LEFT JOIN lists USING (record_id)"""


def explode_tokens(tokens_sql: str) -> str:
    """Return SQL that explodes a query's tokens into ``(record_id, term, place)`` rows."""
    return f"""
    SELECT record_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place
    FROM ({tokens_sql})"""


def build_analyzer_variants(tokens_sql: str) -> dict[str, str]:
    """Return SQL for each of the four analyzers, given a query for the default tokens."""
    return {
        "default": tokens_sql,
        "stem": stem_tokens(tokens_sql),
        "stop": remove_stop_words(tokens_sql),
        "stemStop": remove_stop_words(stem_tokens(tokens_sql)),
    }


def count_term_frequencies(tokens_sql: str) -> str:
    """Return SQL that aggregates a query's tokens into ``(term, df, n_occurrences)``."""
    return f"""
    SELECT term, count(DISTINCT record_id) AS df, count(*) AS n_occurrences
    FROM ({explode_tokens(tokens_sql)}) GROUP BY term"""


def build_vocabulary(tokens_sql: str) -> str:
    """Return SQL for the pruned vocabulary ``(term_id, term, df)`` of a query's tokens."""
    return f"""
    SELECT (row_number() OVER (ORDER BY df DESC, term) - 1)::INT AS term_id, term, df
    FROM ({count_term_frequencies(tokens_sql)}) WHERE df > 50"""


def format_tokens(tokens_sql: str, key: str = "record_id") -> str:
    """Return SQL that selects each row's space-separated tokens and token count."""
    return f"""
    SELECT {key}, {join_with_spaces("t.tokens")} AS tokens, len(t.tokens) AS n_tokens FROM ({tokens_sql}) t"""


PAGE_TOKENS = tokenize("FROM page_records")

DEFAULT_TOKENS = format_tokens(PAGE_TOKENS)
STEMMED_TOKENS = format_tokens(stem_tokens(PAGE_TOKENS))
CONTENT_TOKENS = format_tokens(remove_stop_words(PAGE_TOKENS))
CONTENT_STEMS = format_tokens(remove_stop_words(stem_tokens(PAGE_TOKENS)))
WHITESPACE_TOKENS = format_tokens(
    r"""SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\v\f\r]+') AS tokens
    FROM documents""",
    "doc_id",
)

DISTINCT_TERMS = f"SELECT DISTINCT record_id, term FROM ({explode_tokens(PAGE_TOKENS)})"
DOCUMENT_FREQUENCIES = f"SELECT term, df FROM ({count_term_frequencies(PAGE_TOKENS)})"
FREQUENT_TERMS = f"{DOCUMENT_FREQUENCIES} WHERE df > 50"
VOCABULARY = build_vocabulary(PAGE_TOKENS)

TERM_RANKING = f"""
    SELECT term, row_number() OVER ranking - 1 AS term_rank, df, n_occurrences,
        (sum(df) OVER ranking)::BIGINT AS cumulative_df
    FROM ({count_term_frequencies(PAGE_TOKENS)}) WINDOW ranking AS (ORDER BY df DESC, term)"""

ANALYZER_SIZES = " UNION ALL ".join(
    f"""(
    WITH analyzed AS MATERIALIZED ({tokens_sql}),
    uses AS (
        FROM ({explode_tokens("FROM analyzed")}) JOIN ({count_term_frequencies("FROM analyzed")}) USING (term))
    SELECT '{variant}' AS variant, count(*) AS n_tokens, count(DISTINCT term) AS n_terms,
        count(DISTINCT term) FILTER (df > 50) AS vocabulary_size,
        count(*) FILTER (df > 50) AS n_known_tokens,
        count(DISTINCT (record_id, term)) FILTER (df > 50) AS n_cells,
        (SELECT count(*) FROM analyzed) - count(DISTINCT record_id) FILTER (df > 50) AS n_empty_docs
    FROM uses)"""
    for variant, tokens_sql in build_analyzer_variants(PAGE_TOKENS).items()
)

STEM_GROUPS = f"""
    WITH held AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY term) AS holders FROM ({DISTINCT_TERMS})),
    stems AS MATERIALIZED ({stem_terms("SELECT DISTINCT term FROM held")})
    SELECT stem, count(DISTINCT term) AS n_forms,
        string_agg(DISTINCT term, ' ' ORDER BY term) AS forms,
        first(term ORDER BY holders DESC, term) AS top_form, count(DISTINCT record_id) AS df
    FROM held JOIN stems USING (term) GROUP BY stem"""

THRESHOLD_SWEEP = f"""
    WITH uses AS (
        FROM ({explode_tokens(PAGE_TOKENS)}) JOIN ({count_term_frequencies(PAGE_TOKENS)}) USING (term))
    SELECT threshold, count(DISTINCT term) AS vocabulary_size,
        count(DISTINCT record_id || ' ' || term) AS n_cells, count(term) AS n_tokens,
        (SELECT count(*) FROM page_records) - count(DISTINCT record_id) AS n_empty_docs
    FROM (SELECT unnest([0, 1, 5, 10, 50, 100, 500, 1000]) AS threshold)
    LEFT JOIN uses ON df > threshold GROUP BY threshold"""
