"""End-to-end jobs and the ``(spark, data_dir)`` runners of every report.

``data_dir`` is a folder holding the exports as ``<name>.parquet`` tables.
"""
