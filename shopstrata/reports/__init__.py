"""Business reports.

Each report takes DataFrames and returns a DataFrame. The corresponding ``run_*`` job applies it to
the tables in a data directory. String comparisons are exact, and nulls form their own group.
"""
