"""LLM training data preparation: text extraction, filtering, deduplication, mixing and packing.

A document table has ``doc_id`` and ``text`` columns. Throughout this package, null text is treated
as empty, empty input produces empty output, and extra columns may have any name. Operators that
return documents preserve all input columns.
"""
