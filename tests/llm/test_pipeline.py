"""Test end to end that the output shards reflect every pipeline stage."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from quotemill.llm.tables import SCHEMAS, read_corpus_table
from tests.builders import write_parquet
from tests.llm.corpus import edited, generate_text


def test_pipeline_filters_mixes_and_shards_documents(spark, tmp_path):
    item = generate_text("item", 30)
    clean_texts = [generate_text(n, 100) for n in range(120)]
    # Deliberately corrupted texts, duplicates, and a text contaminated with a benchmark item.
    corrupted_texts = [" | ".join(generate_text(-n, 60).split()) for n in range(1, 31)]
    rejected_texts = [
        *corrupted_texts,
        clean_texts[100],
        edited(clean_texts[101], 0, 1),
        f"{generate_text('host', 70)} {item}",
    ]
    items = [item, "Quux corge", "世界上最高的山峰是哪一座？"]
    rejected_texts += [
        f"{generate_text(short_item, 70)} {short_item}" for short_item in items[1:]
    ]
    records = [
        {"doc_id": n, "text": text, "source": "books" if 100 <= n < 120 else "web"}
        for n, text in enumerate(clean_texts + rejected_texts)
    ]
    labels = [{"doc_id": n, "quality": int(n < 120)} for n in range(0, 150, 2)]
    benchmark = [{"item_id": n, "text": text} for n, text in enumerate(items)]
    tables = {"documents": records, "labels": labels, "benchmark": benchmark}
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)

    shards = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert set(range(100, 120)) <= {row.doc_id for row in shards} <= set(range(120))
    # A 63/37 split has 95% of the entropy of a uniform split.
    assert Counter(row.source for row in shards) == {"web": 76, "books": 44}
    assert len({(row.shard, row.slot) for row in shards}) == len(shards)
    assert len({(row.text, row.shard) for row in shards}) == len(
        {row.text for row in shards}
    )


def test_pipeline_deduplicates_and_shards_small_corpus(spark, data_dir):
    corpus_dir = str(Path(data_dir).with_name("sf0.001"))
    input_texts = dict(
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )

    shards = corpus_pipeline.run(spark, corpus_dir).collect()

    output_texts = {row.doc_id: row.text for row in shards}
    assert output_texts.items() < input_texts.items()
    assert len(set(output_texts.values())) == len(output_texts) > len(input_texts) / 2
    shard_sizes = Counter(row.shard for row in shards)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in shards) == expected_slots
