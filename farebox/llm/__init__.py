"""Training-data operators: filtering, deduplication, tokenising, scoring and formatting.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``jobs`` applies them to a folder of tables.
"""
