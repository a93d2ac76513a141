"""End-to-end jobs over a folder of tables.

Every job takes a ``SparkSession`` and the folder holding the tables as
``<folder>/<table>.parquet`` (``visit_actions``, ``user_profiles``,
``product_catalog``, ``start_log_lines``, ``event_log_lines``,
``log_feed``) and returns a lazy DataFrame. Jobs whose purpose is to write
(tables, files, streams) write first and return what they wrote, read back.
"""
