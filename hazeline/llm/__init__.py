"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding.

Operators read only the columns they reference, so extra columns never cause name collisions. Empty input produces an
empty result with the usual schema, null text is treated as empty, and texts are never truncated. Each operator's
docstring describes how it handles null and duplicate ids.
"""
