"""Named end-to-end jobs. Each is a function of ``(spark, base_dir)`` that reads the stored
tables below ``base_dir`` and returns the job's result as a DataFrame; the ``*_SQL``
constants beside them state the same result in DuckDB SQL over views named like the tables.
"""
