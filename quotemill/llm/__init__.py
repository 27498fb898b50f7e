"""Text corpus preparation for LLM training: filter, deduplicate, scan, mix and shard.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- IDs may be null or duplicated. Each row is a separate document and gets its own output row.
- Other columns pass through unchanged, including nulls. An input column with the same name as an
  output column is overwritten; no other name collisions are possible.
- Empty input produces an empty result with the usual schema.
"""
