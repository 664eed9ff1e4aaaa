"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and packing.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Null text is treated
as empty, text is never truncated, and empty input produces empty output. Each operator documents how it handles
null and duplicate ids.
"""
