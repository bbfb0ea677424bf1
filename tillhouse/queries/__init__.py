"""Predefined queries over a directory of Parquet inputs, each called as ``query(spark, data_dir)``.

Queries run the plans and jobs against that directory and share no state between calls. Those that
write tables use the given ``warehouse``, or create a new one in the shared directory.
"""
