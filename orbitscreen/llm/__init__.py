"""Text preprocessing for language-model training: extraction, filtering, deduplication, formatting and packing.

Operators are DataFrame transformations. Each documents its own behaviour in addition to these shared conventions:

- Null text is treated as an empty string, and text is never truncated.
- Only the documented columns are read, so extra columns may have any name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library imports this package.
"""
