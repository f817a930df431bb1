"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and process
each text in full. Unless documented otherwise:

- null text is treated as an empty string;
- `doc_id` may be null or duplicated, and the output has one row per input row;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces empty output.

No other part of the library imports this package.
"""
