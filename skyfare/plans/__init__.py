"""Jobs: each reads a folder of survey tables and returns (or writes) a result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs that must persist a table write it under
:func:`skyfare.workspace.table_location` unless ``out_root`` is given.
"""
