"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is processed without truncation.
- Rows with the same ``doc_id`` and ``text`` count as one document. A null ``doc_id`` sorts last.
- Output columns overwrite input columns of the same name. All other columns pass through, regardless of name.
- Empty input produces an empty result with the usual schema.
"""
