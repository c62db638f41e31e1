"""Relational building blocks: enrichment, window summaries, dimension upkeep, sampling."""
