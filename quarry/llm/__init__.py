"""Training-data operators: duplicates, filters, scoring, mixing, sharding, search and token files.

Each module holds one operator that works on any DataFrame with the named
columns, and one job function of (spark, data_dir) that applies it to a whole
landed table.
"""
