"""Training data preparation for language models: corpus cleaning, deduplication, mixing, tokenization and search.

Operators take and return DataFrames. Added columns overwrite input columns of the same name, and all other columns
are preserved. The jobs in ``queries`` apply these operators to the tables in a data directory.
"""
