"""Detect benchmark contamination using SimHash windows, a Hamming index and exact verification.

A window is a sequence of words at any offset, with the same length as some benchmark item; it may
extend past either end of its text. It matches an item of the same size if their SimHash
fingerprints are within a Hamming radius and their weighted shingles are similar enough. Case,
punctuation and spacing are ignored. Everything runs as DataFrame operations.

Each third of a window or item is fingerprinted separately, and one third within the radius makes
the pair a candidate. With a single fingerprint, a truncated copy would be too far from its item for
an index to distinguish it from unrelated text. However, any contiguous two thirds of an item
contain one complete third, and scattered edits leave one third nearly intact. This allows a small
radius and wide index blocks.

A corpus has one window per word and item size, far too many to fingerprint. Windows are therefore
pruned when they contain too few benchmark shingles to pass verification against any item of their
size. The bound is exact, so the matches are the same as those of an exhaustive search.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    array_union,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from quotemill.llm.columns import pack_row, text_digest, unpack_row, text_or_empty
from quotemill.operators.joins import broadcast_if_small, prepare_lookup_table
from quotemill.session import checkpoint

_NUM_PARTS = 3
_WINDOW_KEY = ["digest", "size", "start"]
# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and index settings for matching a window to a benchmark item.

    Similarity is the Jaccard similarity of distinct shingles, weighted by character length so that
    sequences of short function words contribute little. A fingerprint has ``blocks`` blocks of
    ``block_bits`` bits. ``radius`` must be tuned to ``min_similarity``: 0.5 corresponds to
    scattered edits replacing a ninth of the words, which flips about 8 of 54 bits. With the
    defaults, an item takes 1,548 index rows and collides with 0.6% of unrelated windows of the
    same size.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    radius: int = 8
    blocks: int = 3
    block_bits: int = 18

    def __post_init__(self) -> None:
        if self.blocks < 2 or not 0 < self.bits <= 64:
            raise ValueError(
                "A fingerprint has two blocks or more, and at most 64 bits."
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The similarity must lie above 0 and up to 1.")

    @property
    def bits(self) -> int:
        """The fingerprint length in bits."""
        return self.blocks * self.block_bits


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns by checking ``docs`` against ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text``. ``matches`` has one entry per matched item,
    sorted by id: the ``item_id``, the ``similarity`` of its best window, the Hamming ``distance``
    of their closest third, and the window's ``start`` as a word offset in the text. Ties between
    windows are broken by earliest start, then smallest distance.

    ``matches`` is empty for null, blank and unmatched texts, and for all texts if the benchmark is
    empty. An item shorter than a shingle matches wherever its words occur consecutively, an item
    without words matches nothing, and items that share an id (including null) count as one.
    Duplicate texts are searched once and the result is joined to all their rows. Texts of any
    length are searched in full, document ids are ignored, and existing columns with the output
    names are replaced. Empty input returns no rows.
    """
    matches = _find_matches(docs, benchmark, config)
    entry = struct("item_id", "similarity", "distance", "start")
    grouped = matches.groupBy("digest").agg(
        array_sort(collect_list(entry)).alias("matches")
    )
    match_lookup = broadcast_if_small(checkpoint(grouped), matches.count())
    return unpack_row(
        pack_row(docs, digest=text_digest()).join(match_lookup, "digest", "left"),
        contaminated=col("matches").isNotNull(),
        matches=coalesce("matches", array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving the input columns."""
    contaminated = prepare_lookup_table(
        _find_matches(docs, benchmark, config).select("digest").distinct()
    )
    return unpack_row(
        pack_row(docs, digest=text_digest()).join(contaminated, "digest", "left_anti")
    )


def normalized_words() -> Column:
    """Tokenize ``text`` into uppercase runs of letters and digits, so ``ß`` equals ``SS``.

    In scripts written without spaces, each character is treated as a word.
    """
    spaced = regexp_replace(text_or_empty(), _UNSPACED_SCRIPT_PATTERN, " $0 ")
    text = when(text_or_empty().rlike(r"[^\x00-\u0DFF]"), spaced).otherwise(
        text_or_empty()
    )
    return array_remove(split(upper(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def simhash(df: DataFrame, keys: list[str], n_bits: int) -> DataFrame:
    """Compute the SimHash ``fingerprint`` per key from distinct ``words`` weighted by length."""
    word = explode(array_distinct("words")).alias("word")
    features = df.select(*keys, word).select(
        *keys, xxhash64("word").alias("hash"), length("word").alias("weight")
    )
    bit_weights = (
        f"sum(weight * getbit(hash, {bit})) AS ayes_{bit}" for bit in range(n_bits)
    )
    bits = (
        f"shiftleft(bigint(2 * ayes_{bit} > total), {bit})" for bit in range(n_bits)
    )
    return (
        features.groupBy(*keys)
        .agg(F.sum("weight").alias("total"), *map(expr, bit_weights))
        .select(*keys, expr(" | ".join(bits)).alias("fingerprint"))
    )


def find_block_collisions(
    probes: DataFrame,
    indexed: DataFrame,
    config: MatchConfig,
    keys: Sequence[str] = ("size",),
) -> DataFrame:
    """Join rows on ``keys``, returning a pair for each nearly equal ``block`` of ``fingerprint``.

    This is multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints within the radius
    differ by at most ``radius // blocks`` bits in some block, so the index stores every block of
    ``indexed`` with all such variants. ``differing`` is the XOR of the pair's fingerprints.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(config.radius // config.blocks + 1)
        for bits in combinations(range(config.block_bits), count)
    ]

    def explode_blocks(df: DataFrame) -> DataFrame:
        blocks = posexplode(array(*_split_into_blocks(col("fingerprint"), config)))
        return df.select("*", blocks.alias("block", "value"))

    index = (
        explode_blocks(indexed)
        .withColumn("mask", explode(lit(masks)))
        .withColumn("value", col("value").bitwiseXOR(col("mask")))
        .withColumnRenamed("fingerprint", "indexed")
        .drop("mask")
    )
    return (
        explode_blocks(probes)
        .join(prepare_lookup_table(index), [*keys, "block", "value"])
        .withColumn("differing", col("fingerprint").bitwiseXOR(col("indexed")))
        .drop("value", "fingerprint", "indexed")
    )


def join_within_hamming_radius(
    probes: DataFrame,
    indexed: DataFrame,
    config: MatchConfig,
    keys: Sequence[str] = ("size",),
) -> DataFrame:
    """Join rows on ``keys`` where ``fingerprint`` is within the radius, adding the ``distance``.

    Each pair is returned once, by keeping only its first block from :func:`find_block_collisions`.
    """
    max_flips = config.radius // config.blocks
    blocks = _split_into_blocks(col("differing"), config)
    first_block = coalesce(
        *(when(bit_count(block) <= max_flips, i) for i, block in enumerate(blocks))
    )
    return (
        find_block_collisions(probes, indexed, config, keys)
        .withColumn("distance", bit_count("differing"))
        .filter((col("distance") <= config.radius) & (col("block") == first_block))
        .drop("block", "differing")
    )


def _split_into_blocks(value: Column, config: MatchConfig) -> list[Column]:
    shifts = range(0, config.bits, config.block_bits)
    return [
        shiftrightunsigned(value, shift).bitwiseAND(2**config.block_bits - 1)
        for shift in shifts
    ]


def _slice_words(start: Column, stop: Column) -> Column:
    """Slice ``words`` from ``start`` to ``stop`` (exclusive), clamped to the array bounds."""
    start, stop = (greatest(bound, lit(0)).cast("int") for bound in (start, stop))
    return F.slice("words", start + 1, stop - start)


def _compute_fingerprints(
    windows: DataFrame, keys: list[str], config: MatchConfig
) -> DataFrame:
    """Compute a ``fingerprint`` per non-empty ``part`` of the ``size`` words from ``start``."""
    start, stop = (
        expr(f"start + (part + {step}) * size div {_NUM_PARTS}") for step in (0, 1)
    )
    parts = windows.withColumn("part", explode(lit(list(range(_NUM_PARTS)))))
    parts = parts.withColumn("words", _slice_words(start, stop))
    return simhash(parts, [*keys, "part"], config.bits)


def _shingle_at(start: Column, width: int) -> list[Column]:
    return [col("words")[start + offset] for offset in range(width)]


def _shingle_starts(width: int) -> Column:
    last_start = size("words") - width
    return when(last_start >= 0, sequence(lit(0), last_start))


def _shingles(width: int) -> Column:
    """Return the distinct shingles of ``words``, with a space before each word.

    Fewer than ``width`` words form a single shingle.
    """

    def build_shingle(start: Column) -> Column:
        return concat_ws(" ", lit(""), F.slice("words", start + 1, width))

    starts = coalesce(_shingle_starts(width), array(lit(0)))
    return array_distinct(transform(starts, build_shingle))


def _shingle_weight(shingles: Column) -> Column:
    return length(array_join(shingles, ""))


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the windows per ``digest`` that contain enough shingles from items of the same size.

    To pass verification, a window needs at least ``min_similarity`` times the minimum weight of
    those items. Each window is emitted once, for the first benchmark shingle it contains.
    """
    position = col("at")
    shingle_width = least("size", lit(config.shingle_words))
    min_weights = items.groupBy("size").agg(
        F.min(_shingle_weight(col("shingles"))).alias("lightest")
    )

    def find_hits(width: int) -> DataFrame:
        words = _shingle_at(position, width)

        def hash_shingles(df: DataFrame, *columns: Column | str) -> DataFrame:
            exploded = df.withColumn("at", explode(_shingle_starts(width)))
            return exploded.select(xxhash64(*words).alias("shingle"), "at", *columns)

        weight = sum(length(word) + 1 for word in words).alias("weight")
        item_shingles = (
            hash_shingles(items.filter(shingle_width == width), "size", weight)
            .drop("at")
            .distinct()
        )
        return hash_shingles(texts, "digest").join(
            prepare_lookup_table(item_shingles.join(min_weights, "size")), "shingle"
        )

    widths = items.agg(collect_set(shingle_width)).first()[0] or [config.shingle_words]
    hits = reduce(lambda a, b: a.union(b), map(find_hits, widths)).distinct()

    window_spec = Window.partitionBy("digest", "size")
    lookahead_weight = F.sum("weight").over(
        window_spec.orderBy(position / col("size")).rangeBetween(0, 1)
    )
    after_previous_hit = lag(position + 1).over(
        window_spec.orderBy(position / col("size"))
    )
    earliest_start = greatest(
        after_previous_hit, position + shingle_width - col("size")
    )
    return (
        hits.withColumns({"ahead": lookahead_weight, "earliest": earliest_start})
        .filter(col("ahead") / col("lightest") >= config.min_similarity)
        .filter(col("earliest") <= position)
        .select(
            "digest", "size", explode(sequence("earliest", position)).alias("start")
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the best verified window for each text ``digest`` and ``item_id``."""
    width = config.shingle_words
    items = checkpoint(
        benchmark.select("item_id", normalized_words().alias("words"))
        .distinct()
        .withColumns({"size": size("words"), "shingles": _shingles(width)})
        .filter(col("size") > 0)
        .withColumn("item", monotonically_increasing_id())
    )
    texts = docs.select(text_digest().alias("digest"), "text")
    tokenized = texts.select("digest", normalized_words().alias("words"))
    windows = checkpoint(_find_candidate_windows(tokenized, items, config))
    candidate_texts = checkpoint(
        texts.join(prepare_lookup_table(windows.select("digest").distinct()), "digest")
        .dropDuplicates(["digest"])
        .select("digest", normalized_words().alias("words"))
    )

    candidate_pairs = join_within_hamming_radius(
        _compute_fingerprints(
            windows.join(candidate_texts, "digest"), _WINDOW_KEY, config
        ),
        _compute_fingerprints(
            items.withColumn("start", lit(0)), ["item", "size"], config
        ),
        config,
        ["size", "part"],
    )
    window_shingles = col("own")
    item_shingles = col("shingles")
    start = col("start")
    shared_weight = _shingle_weight(array_intersect(window_shingles, item_shingles))
    best_match = F.min(struct((-col("similarity")).alias("loss"), "start", "distance"))
    return checkpoint(
        candidate_pairs.join(candidate_texts, "digest")
        .withColumn("words", _slice_words(start, start + col("size")))
        .withColumn("start", greatest(start, lit(0)))
        .select("digest", "start", "item", "distance", _shingles(width).alias("own"))
        .join(items.select("item", "item_id", "shingles"), "item")
        .withColumn(
            "similarity",
            shared_weight
            / _shingle_weight(array_union(window_shingles, item_shingles)),
        )
        .groupBy("digest", "item_id")
        .agg(best_match.alias("best"))
        .select("digest", "item_id", (-col("best.loss")).alias("similarity"), "best.*")
        .filter(col("similarity") >= config.min_similarity)
        .drop("loss")
    )
