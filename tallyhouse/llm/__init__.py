"""Preparing text for language-model training: screening, deduplicating, mixing and
sharding corpora. Every operator takes and returns DataFrames; ``jobs`` applies them to
a folder of tables."""
