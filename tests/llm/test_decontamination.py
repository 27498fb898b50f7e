"""Test benchmark matching against a reference that fingerprints and verifies every window."""

import random
import re

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from quotemill.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
    find_block_collisions,
    join_within_hamming_radius,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, edited, generate_text

CHINESE_QUESTION = "世界上最高的山峰是哪一座？"


def benchmark(spark, items):
    records = ({"item_id": item_id, "text": text} for item_id, text in items)
    return make_df(spark, "item_id bigint, text string", records)


def plain(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").upper())


def weight(shingle_set):
    return sum(len(word) + 1 for shingle in shingle_set for word in shingle)


def shingles(words):
    return set(zip(words, words[1:], words[2:])) or {tuple(words)}


def window_similarities(words, item):
    item_shingles = shingles(item)
    for start in range(1 - len(item), len(words)):
        window_shingles = shingles(words[max(start, 0) : start + len(item)])
        yield start, weight(window_shingles & item_shingles) / weight(
            window_shingles | item_shingles
        )


def has_similar_window(text, item):
    return any(
        similarity >= 0.5
        for _, similarity in window_similarities(plain(text), plain(item))
    )


def brute_force(spark, texts, items, config):
    vocabulary = [
        (word,) for word in {w for text in texts + items for w in plain(text)}
    ]
    hashes_df = spark.createDataFrame(vocabulary, "word string").select(
        "word", xxhash64("word")
    )
    hashes = dict(hashes_df.collect())

    def simhash(words):
        def sum_bit_weights(bit):
            return sum(
                len(word) * (1 if hashes[word] >> bit & 1 else -1)
                for word in set(words)
            )

        return sum((sum_bit_weights(bit) > 0) << bit for bit in range(config.bits))

    def split_thirds(words, start, size):
        bounds = [max(start + part * size // 3, 0) for part in range(4)]
        return [words[first:stop] for first, stop in zip(bounds, bounds[1:])]

    def find_best_window(words, item):
        windows = []
        for start, similarity in window_similarities(words, item):
            if similarity >= config.min_similarity:
                pairs = zip(
                    split_thirds(words, start, len(item)),
                    split_thirds(item, 0, len(item)),
                )
                distance = min(
                    (simhash(a) ^ simhash(b)).bit_count() for a, b in pairs if a
                )
                if distance <= config.radius:
                    windows.append((similarity, -max(start, 0), -distance))
        return max(windows, default=None)

    return [
        [
            (item_id, best[0], -best[2], -best[1])
            for item_id, item in enumerate(items)
            if plain(item) and (best := find_best_window(plain(text), plain(item)))
        ]
        for text in texts
    ]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(3, 0.3, 9, 4, 16)])
def test_contamination_flags_match_brute_force(spark, matching):
    items = [generate_text(n, size) for n, size in enumerate([3, 12, 30, 30, 55])]
    items += [
        "Große Straße, kleine Gasse",
        "too short",
        None,
        "Quux!",
        CHINESE_QUESTION,
        "?!",
    ]
    texts = [
        f"{generate_text(-seed, seed % 7)} {edited(items[1 + seed % 4], seed, seed // 4)} {generate_text(99, seed)}"
        for seed in range(32)
    ]
    texts += [
        items[0],
        f"{items[2]}\n{items[3]}. {items[2]}",
        items[4][:330],
        items[2][:-9],
    ]
    texts += [
        "GROSSE STRASSE!! KLEINE!! GASSE",
        "too short",
        "",
        None,
        generate_text("clean", 80),
    ]
    texts += [f"{generate_text('long', 20_000)} {items[1]}"]
    texts += [
        "far too short, quux",
        "short too",
        f"请问{CHINESE_QUESTION}谢谢",
        CHINESE_QUESTION[::-1],
    ]
    flagged = collect_by_id(
        flag_contamination(
            documents(spark, texts), benchmark(spark, enumerate(items)), matching
        )
    )
    expected = brute_force(spark, texts, items, matching)
    assert [list(map(tuple, flagged[n].matches)) for n in range(len(texts))] == expected
    assert [flagged[n].contaminated for n in range(len(texts))] == list(
        map(bool, expected)
    )
    assert 15 < sum(map(bool, expected[:37])) < 38 and expected[35]
    matched_ids = [
        [match[0] for match in matches] for matches in (expected[37], *expected[-4:])
    ]
    assert matched_ids == [[6], [6, 8], [], [9], []]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=7, blocks=4, block_bits=16)]
)
def test_hamming_join_returns_each_match_within_radius_once(spark, matching):
    rng, n_bits = random.Random(0), matching.bits
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(n_bits), n % 28)) for n in range(400)
    ]
    flip_masks.append(
        sum(1 << (n * n_bits // matching.radius) for n in range(matching.radius))
    )
    signed_rows = [
        (n, 9, (mask ^ 12345) - ((mask >> 63) << 64))
        for n, mask in enumerate(flip_masks)
    ]
    probes_df = spark.createDataFrame(
        signed_rows, "probe int, size int, fingerprint bigint"
    )
    index_df = spark.createDataFrame(
        [(9, 12345), (8, 12345)], "size int, fingerprint bigint"
    )
    distances = enumerate(map(int.bit_count, flip_masks))
    assert collect_sorted_rows(
        join_within_hamming_radius(probes_df, index_df, matching), "probe", "distance"
    ) == [(n, distance) for n, distance in distances if distance <= matching.radius]


def test_collision_rate_of_unrelated_pairs_is_below_one_percent(spark):
    def make_fingerprints_df(id_col, count):
        df = spark.range(count).select(col("id").alias(id_col), explode(lit([0, 1, 2])))
        return df.toDF(id_col, "part").withColumn(
            "fingerprint", xxhash64(lit(id_col), "*")
        )

    collisions_df = find_block_collisions(
        make_fingerprints_df("window", 2_000),
        make_fingerprints_df("item", 50),
        MatchConfig(),
        ["part"],
    )
    assert (
        0
        < collisions_df.select("window", "item").distinct().count()
        < 0.01 * 2_000 * 50
    )


def test_recall_is_full_for_truncated_items_and_high_for_edited_items(spark):
    """Recall is measured against the shingle similarity check alone, applied to every window."""
    items = [generate_text(f"item {n}", 20 + n) for n in range(60)]

    def slice_words(item, start_fraction, end_fraction):
        words = item.split()
        return " ".join(
            words[int(start_fraction * len(words)) : int(end_fraction * len(words))]
        )

    def pad_with_noise(seed, passage):
        return f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 40)}"

    scenarios = {
        "head": lambda n, item: pad_with_noise(n, slice_words(item, 0, 0.75)),
        "middle": lambda n, item: pad_with_noise(n, slice_words(item, 0.12, 0.87)),
        "tail that opens a text": lambda n, item: f"{slice_words(item, 0.3, 1)} {generate_text(n, 40)}",
        "text inside the item": lambda n, item: slice_words(item, 0.2, 0.85),
        "edited": lambda n, item: pad_with_noise(n, edited(item, n, (20 + n) // 10)),
    }
    texts = [
        make_text(n, item)
        for make_text in scenarios.values()
        for n, item in enumerate(items)
    ]
    flagged = collect_by_id(
        flag_contamination(documents(spark, texts), benchmark(spark, enumerate(items)))
    )
    for i, scenario in enumerate(scenarios):
        doc_ids = range(i * len(items), (i + 1) * len(items))
        detected = [
            flagged[n].contaminated
            for n, item in zip(doc_ids, items)
            if has_similar_window(texts[n], item)
        ]
        assert len(detected) > 40
        assert sum(detected) >= (0.9 if scenario == "edited" else 1) * len(
            detected
        ), scenario


def test_detects_items_truncated_at_end_of_text(spark):
    items = [generate_text(f"item {n}", 40) for n in range(40)]
    texts = [
        f"{generate_text(n, 30)} {' '.join(item.split()[:30])}"
        for n, item in enumerate(items)
    ]
    flagged = collect_by_id(
        flag_contamination(documents(spark, texts), benchmark(spark, enumerate(items)))
    )
    matched_ids = [[match.item_id for match in flagged[n].matches] for n in range(40)]
    assert matched_ids == [[n] for n in range(40)]


def test_handles_duplicate_rows_nulls_and_empty_benchmark(spark):
    item = generate_text("item", 20)
    docs_df = documents(
        spark, [item, item, item, "clean", "clean", None], [1, 1, None, 1, None, 2]
    )
    benchmark_df = benchmark(spark, [(None, item), (None, item), (4, None)])
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    ) == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 6
