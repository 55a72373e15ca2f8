"""End-to-end jobs and entry points over a folder of Parquet tables.

Entry points take ``(spark, tables_dir)``: they read the named tables
(``log_records``, ``log_lines``, ``alert_log``) from ``tables_dir`` and
return the lazy result DataFrame.
"""
