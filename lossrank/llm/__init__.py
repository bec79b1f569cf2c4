"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization, packing and sharding.

Each operator selects only the columns it needs, so other input columns never collide with its internal ones. Reports
are keyed by the id column. Functions named ``drop_...`` return the retained input rows with all their columns.
"""
