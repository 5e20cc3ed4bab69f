"""Training corpus preparation: filtering, deduplication, mixing, tokenization and vector search.

The text operators take a DataFrame with `doc_id` and `text` and return it with added columns. They share these rules:

- Null text is treated as empty, and an empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, unless an output column of the same name replaces them.
- A document is identified by `doc_id` and `text` together. Rows that match on both get the same result, and a null
  `doc_id` is a valid ID that sorts last.
- Texts are processed whole, so a task's memory usage is proportional to its longest text.

Nothing else in the library depends on this package.
"""
