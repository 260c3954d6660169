"""The lakehouse jobs: bronze loads, silver cleaning, gold reports and analytics.

Every job has a pure form (DataFrames in, a DataFrame out) and an entry
point taking ``(spark, data_dir)`` that reads the raw tables from
``data_dir`` and builds the whole plan lazily, so Catalyst optimises it end
to end. Entry points whose job writes a table (silver and gold publishing,
merges, exports) write it under a fresh lakehouse and return it as stored.
"""
