"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that store
tables write them under the session's store root (see
:mod:`curbcast.sources.store`) and return what they stored, read back.
"""
