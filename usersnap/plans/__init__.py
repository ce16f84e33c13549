"""The jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the project tables as parquet
datasets (``user_records.parquet``, ``landed_files.parquet``, ...). Jobs
that write tables write them under the session's shared folder (see
`usersnap.workspace`) and return what they read back.
"""
