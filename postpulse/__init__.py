"""postpulse: sentiment analytics for streams and tables of short posts, on Spark.

Ingests JSON status messages, validates and scores them against word
lists, keeps the latest version of each post in a keyed table, exports to
CSV, JSON and key-value cells, and reports score distributions, daily
volumes, sentiment splits and the terms behind word clouds -- all as
DataFrame, SQL and Structured Streaming jobs.
"""
