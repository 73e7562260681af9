"""Text corpus preparation for language model training: filtering, deduplication, mixing and formatting.

Operators take DataFrames. Each has a corresponding ``run_*`` job that applies it to the tables in a data directory.
"""
