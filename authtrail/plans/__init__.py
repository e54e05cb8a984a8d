"""End-to-end jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the project's Parquet tables
(``audit_log.parquet``, ``users.parquet``, ...).  Jobs that must write
(exports, snapshots, streams) write under the session's checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder.
"""
