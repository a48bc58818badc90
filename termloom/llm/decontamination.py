"""Detect benchmark contamination with windowed SimHash, using only built-in Spark functions.

1. Each item gets the largest window size that suits its length, and documents are split into
   overlapping windows of those sizes. Each window has a 64-bit SimHash (Charikar, 2002). All of an
   item's windows are indexed, so a document window aligns with one wherever a copy starts.
2. Fingerprints are split into ``radius // 2 + 1`` blocks. Two fingerprints within Hamming distance
   ``radius`` have a block that differs in at most one bit, so an equi-join on blocks and their
   one-bit variants finds every such pair (Norouzi et al., 2012). The radius allows edited copies
   to match.
3. Every item-sized passage around a hit is compared exactly with the item, using word shingles
   weighted by inverse document frequency (IDF) across items.

The corpus is fingerprinted once and never shuffled; only candidate passages are shuffled.
"""

from collections.abc import Mapping
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from termloom.llm.rows import long_array, text_digest, text_or_empty, pack_row
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import (
    get_broadcast_limit,
    materialize,
    materialize_as_table,
    materialize_with_aggregates,
)

# Runs of letters and digits; in scripts written without spaces, each character is a word.
WORD = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9fff}]]+|[\x{3040}-\x{9fff}]"
# Maps each window size to the stride between document windows, both in words.
STRIDES = {size: size // 4 + 1 for size in (1, 2, 3, 5, 7, 11, 17, 25, 37, 55)}
# Words of at most this many bytes are mostly stop words, which are common to all windows.
SHORT_WORD_BYTES = 3
HAMMING_RADIUS = 11
FINGERPRINT_BITS = 64
INDEX_ROW_BYTES = 24
# Weights are scaled to integers so that their sums do not depend on summation order.
WEIGHT_UNIT = 1_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = HAMMING_RADIUS,
    exhaustive: bool = False,
) -> DataFrame:
    """Return ``(digest, item_id, similarity)`` for each distinct text and each item it contains.

    ``benchmark`` has columns ``item_id`` and ``text``. Case, whitespace and punctuation are
    ignored. Similarity is the largest fraction of the item's shingle weight found in one
    item-sized passage, and must be at least ``threshold``. Texts are never truncated.

    Verbatim copies are always found; edited copies are found if some window stays within ``radius``
    bits. An ``exhaustive`` search has no false negatives: it matches shingle-sized windows exactly
    at every word offset, and uses prefix filtering to index enough of each item's shingles that a
    passage with none of them cannot reach the threshold (Chaudhuri et al., 2006).

    An item shorter than ``shingle_words`` words is a single shingle, and an item with no words
    never matches. Items are deduplicated, and items with a null id are reported with that null id.
    """
    if not 0 <= radius < FINGERPRINT_BITS or shingle_words < 1:
        raise ValueError("The radius must be from 0 to 63, and a shingle needs a word")
    strides = dict.fromkeys(STRIDES, 1) if exhaustive else STRIDES
    match_length = col("width") if exhaustive else F.size("words")
    items, stats = materialize_with_aggregates(
        _prepare_items(benchmark, shingle_words, strides, match_length),
        n_items=F.count("*"),
        sizes=collect_set("size"),
    )
    weights = Lookup(_compute_shingle_weights(items, stats["n_items"]), "pair")
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    tokenized = texts.select("digest", extract_words(col("text")).alias("words"))
    doc_windows = fingerprint_document_windows(
        tokenized, {size: strides[size] for size in stats["sizes"]}
    )
    item_windows = fingerprint_item_windows(
        _select_rarest_shingles(weights.table, threshold) if exhaustive else items
    )
    hits = join_similar_windows(doc_windows, item_windows, 0 if exhaustive else radius)
    spans = materialize(_extract_candidate_spans(texts, hits))
    return (
        _score_passages(spans, weights)
        .filter(col("similarity") >= threshold)
        .groupBy("digest", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_id`` and ``similarity`` per row.

    ``item_id`` is the most similar item, with ties broken by smallest id. Clean, empty or null
    text gets a null item and similarity 0. ``options`` are passed to ``find_contamination``.
    """
    best_item = min_by("item_id", struct(-col("similarity"), "item_id"))
    matches = find_contamination(docs, benchmark, **options).groupBy("digest")
    summary = matches.agg(
        F.count("*").alias("n_items"),
        best_item.alias("item_id"),
        F.max("similarity").alias("best"),
    )
    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    return (
        Lookup(summary, "digest")
        .join(doc_digests, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "item_id",
            coalesce("best", lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    contaminated = Lookup(
        find_contamination(docs, benchmark, **options).select("digest").distinct(),
        "digest",
    )
    return contaminated.join(pack_row(docs, digest=text_digest()), "left_anti").select(
        "row.*"
    )


def extract_words(text: Column) -> Column:
    """Return the lowercased words of a text."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def fingerprint_document_windows(
    texts: DataFrame, strides: Mapping[int, int]
) -> DataFrame:
    """Explode column ``words`` into one row per window, with ``size``, ``start`` and ``simhash``.

    The last window of each size is aligned to the end of the text, or covers all of a shorter text.
    """
    last_start = greatest(F.size("words") - col("size"), lit(0))
    starts = sequence(lit(0), last_start + col("stride") - 1, "stride")
    sizes, steps = (
        lit(list(values)).cast("array<int>") for values in (strides, strides.values())
    )
    windows = (
        _with_word_hashes(texts)
        .select("*", inline(arrays_zip(sizes, steps)).alias("size", "stride"))
        .withColumn("start", explode(starts))
        .withColumn("start", least("start", last_start))
    )
    return _with_simhash(windows.drop("stride"), max(strides, default=1))


def fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Fingerprint every window of length ``size`` in the ``words`` of an item or item fragment."""
    start = explode(sequence(lit(0), F.size("words") - col("size")))
    windows = _with_simhash(
        _with_word_hashes(items).withColumn("start", start), max(STRIDES)
    )
    prefixed_cols = (col(name).alias(f"item_{name}") for name in ("size", "simhash"))
    return windows.select("item", "length", "width", *prefixed_cols).distinct()


def join_similar_windows(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Join document windows to all same-size item windows within Hamming distance ``radius``.

    The index also includes every one-bit variant of each block. If it is too large to broadcast,
    the document windows are materialized and their distinct fingerprints are shuffle-joined to it
    by block. Both strategies return the same pairs.
    """
    n_blocks = radius // 2 + 1
    bounds = list(
        pairwise(FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1))
    )
    masks = [_to_signed((1 << high) - (1 << low)) for low, high in bounds]
    flips = [
        [0, *(_to_signed(1 << bit) for bit in range(*bits) if radius)]
        for bits in bounds
    ]

    def with_join_keys(df: DataFrame, flip: Column = lit(0)) -> DataFrame:
        # Hash the blocks: raw values differ in few bits and would collide in the join's hash table.
        bits = col("simhash").bitwiseAND(col("mask")).bitwiseXOR(col("flip"))
        blocks = df.select("*", posexplode(long_array(masks)).alias("block", "mask"))
        keyed = blocks.withColumn("flip", flip).withColumn(
            "key", xxhash64("size", "block", bits)
        )
        return keyed.drop("mask", "flip")

    def build_fingerprint_key(size_col: str, simhash_col: str) -> Column:
        return struct(
            col(size_col).alias("size"), col(simhash_col).alias("bits")
        ).alias("print")

    items = Lookup(
        item_windows.select("*", build_fingerprint_key("item_size", "item_simhash")),
        "print",
    )
    fingerprints = (
        items.table.select("item_size", "item_simhash")
        .distinct()
        .toDF("size", "simhash")
    )
    index = with_join_keys(
        fingerprints, explode(array(*map(long_array, flips))[col("block")])
    )
    index = index.select("key", "simhash").toDF("item_key", "near")
    diff_bits = col("simhash").bitwiseXOR(col("near"))
    matching_blocks = (
        when(bit_count(diff_bits.bitwiseAND(m)) <= 1, i) for i, m in enumerate(masks)
    )
    join_condition = (
        (col("key") == col("item_key"))
        & (bit_count(diff_bits) <= radius)
        # Deduplicate pairs that match in several blocks by keeping only the first such block.
        & (coalesce(*matching_blocks) >= col("block"))
    )
    output_cols = doc_windows.columns + item_windows.columns
    matched_key = build_fingerprint_key("size", "near")
    index_bytes = items.size.n_rows * sum(map(len, flips)) * INDEX_ROW_BYTES
    if items.size.fits and index_bytes <= get_broadcast_limit(doc_windows.sparkSession):
        # Sort for memory locality: a probe scans all rows for its key, much faster if contiguous.
        hits = with_join_keys(doc_windows).join(
            broadcast(materialize(index.orderBy("item_key"))), join_condition
        )
        return items.join(hits.select(*doc_windows.columns, matched_key)).select(
            output_cols
        )
    materialized = materialize_as_table(doc_windows)
    window_key = build_fingerprint_key("size", "simhash")
    probes = with_join_keys(materialized.select("size", "simhash").distinct())
    hits = materialize(
        probes.join(index.hint("merge"), join_condition).select(
            "size", "simhash", matched_key
        )
    )
    pairs = Lookup(items.join(hits).select(window_key, *item_windows.columns), "print")
    return pairs.join(materialized.select("*", window_key)).select(output_cols)


def _prepare_items(
    benchmark: DataFrame,
    shingle_words: int,
    strides: Mapping[int, int],
    match_length: Column,
) -> DataFrame:
    """Tokenize each item and add its shingle ``width``, passage ``length`` and window ``size``.

    Any ``match_length`` consecutive words of a document contain a document window of that size.
    """
    n_words = F.size("words")
    valid_sizes = (
        when(match_length >= size + stride - 1, size)
        for size, stride in strides.items()
    )
    return (
        benchmark.select("item_id", extract_words(text_or_empty()).alias("words"))
        .filter(n_words > 0)
        .distinct()
        .withColumn("item", monotonically_increasing_id())
        .withColumn("width", least(n_words, lit(shingle_words)))
        # A passage is slightly longer than its item to allow for inserted words.
        .withColumn("length", n_words + 2 * (shiftright(n_words, 3) + 1))
        .withColumn("size", greatest(*valid_sizes))
    )


def _select_rarest_shingles(shingles: DataFrame, threshold: float) -> DataFrame:
    """Keep each item's rarest shingles, until the remaining weight share is below ``threshold``."""
    # On equal weight, prefer longer shingles, which are less likely to occur by chance.
    window_spec = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "offset"
    )
    shares = shingles.withColumn(
        "share", F.sum("weight").over(window_spec) / col("total")
    )
    return shares.filter(col("share") >= threshold).withColumn(
        "words", split("shingle", " ")
    )


def _extract_candidate_spans(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Extract ``3 * length`` words per group of nearby hits, covering all passages around them."""
    midpoint = col("start") + shiftright("size", 1)
    length = col("length")
    span_start = greatest(midpoint - midpoint % length - length, lit(0)).alias("first")
    candidates = collect_set(struct("item", "width", "length", span_start)).alias(
        "wanted"
    )
    span_words = F.slice("words", col("first") + 1, 3 * length).alias("words")
    return (
        Lookup(hits.groupBy("digest").agg(candidates), "digest")
        .join(texts)
        .select("digest", extract_words(col("text")).alias("words"), "wanted")
        .select("digest", "words", inline("wanted"))
        .select("digest", "item", "width", "first", span_words)
        .distinct()
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    """Hash each word, pairing short words with the next so they don't make all windows similar."""

    def hash_word(word: Column, position: Column) -> Column:
        is_short = octet_length(word) <= SHORT_WORD_BYTES
        return xxhash64(word, when(is_short, get("words", position + 1)))

    return df.withColumn("votes", transform("words", hash_word))


def _to_signed(bits: int) -> int:
    return bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)


def _with_simhash(windows: DataFrame, max_size: int) -> DataFrame:
    """Replace ``words`` and ``votes`` with ``simhash``, the bitwise majority of a window's hashes.

    All 64 bit positions are counted in parallel. ``planes[p]`` lists longs whose set bits each have
    weight ``2 ** p``, and full adders reduce every list to one long. Aliasing each layer's results
    keeps the query plan small.
    """
    passthrough_cols, max_size = windows.drop("words", "votes").columns, max_size | 1
    # Hash the last word alone so the fingerprint does not depend on words outside the window.
    last_hash = xxhash64(get("words", col("start") + col("size") - 1)).alias("last")
    other_hashes = F.slice("votes", col("start") + 1, col("size") - 1).alias("others")
    df = windows.select(*passthrough_cols, last_hash, other_hashes)
    # Pad with alternating all-zero and all-one votes, which cancel in pairs; ties resolve to 1.
    votes = (coalesce(get("others", i), lit(-(i % 2))) for i in range(max_size - 1))
    planes = [[col("last"), *votes]]
    aliases = (f"_sum{i}" for i in count())
    while any(len(plane) > 1 for plane in planes):
        aliased = [
            {next(aliases): bits for bits in plane}
            for plane in _apply_adder_layer(_apply_adder_layer(planes))
        ]
        columns = (
            bits.alias(name) for plane in aliased for name, bits in plane.items()
        )
        df = df.select(*passthrough_cols, *columns)
        planes = [[col(name) for name in plane] for plane in aliased]
    majority = max_size // 2 + 1
    simhash = lit(-1).cast("long")
    for power, (plane,) in enumerate(planes):
        simhash = (
            plane.bitwiseAND(simhash)
            if majority >> power & 1
            else plane.bitwiseOR(simhash)
        )
    return df.select(*passthrough_cols, simhash.alias("simhash"))


def _apply_adder_layer(planes: list[list[Column]]) -> list[list[Column]]:
    """Apply one layer of full and half adders, each giving a sum and a carry for the next plane."""
    result = [[] for _ in range(len(planes) + 1)]
    for power, plane in enumerate(planes):
        while len(plane) > 2:
            a, b, c, *plane = plane
            partial_sum = a.bitwiseXOR(b)
            result[power].append(partial_sum.bitwiseXOR(c))
            result[power + 1].append(
                a.bitwiseAND(b).bitwiseOR(partial_sum.bitwiseAND(c))
            )
        if len(plane) == 2 and not result[power]:
            a, b, *plane = plane
            result[power].append(a.bitwiseXOR(b))
            result[power + 1].append(a.bitwiseAND(b))
        result[power] += plane
    return [plane for plane in result if plane]


def _shingles() -> Column:
    starts = sequence(lit(1), greatest(F.size("words") - col("width") + 1, lit(1)))
    return transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, "width"))
    )


def _item_shingle_key() -> Column:
    return concat_ws(" ", "item", "shingle").alias("pair")


def _compute_shingle_weights(items: DataFrame, n_items: int) -> DataFrame:
    """Return each item's distinct shingles with their IDF weights and the item's total weight."""
    shingles = posexplode(array_distinct(_shingles())).alias("offset", "shingle")
    item_shingles = items.select("*", shingles).drop("words")
    weight = F.round(WEIGHT_UNIT * log1p(n_items / F.count("*"))).cast("long")
    weighted = item_shingles.join(
        item_shingles.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total"))
    return weighted.join(totals, "item").select("*", _item_shingle_key())


def _score_passages(spans: DataFrame, weights: Lookup) -> DataFrame:
    """Slide a passage over each span, emitting its share of the item's weight at every change."""
    span_keys = ["digest", "item", "first"]
    shingles = posexplode(_shingles()).alias("at", "shingle")
    span_shingles = spans.select(*span_keys, shingles).select(
        "digest", "first", "at", _item_shingle_key()
    )
    # Count each shingle once per passage, at its first occurrence in that passage.
    position, weight = col("at"), col("weight")
    prev_position = lag(position).over(
        Window.partitionBy(*span_keys, "pair").orderBy(position)
    )
    min_start = greatest(position + col("width") - col("length"), prev_position + 1)
    deltas = stack(lit(2), "enters", weight, position + 1, -weight).alias(
        "start", "change"
    )
    running_weight = F.sum("change").over(
        Window.partitionBy(*span_keys).orderBy("start")
    )
    return (
        weights.join(span_shingles)
        .repartition(*span_keys)
        .withColumn("enters", min_start)
        .select(*span_keys, "item_id", "total", deltas)
        .select(
            "digest", "item_id", (running_weight / col("total")).alias("similarity")
        )
    )
