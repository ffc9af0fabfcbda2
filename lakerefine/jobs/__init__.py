"""Named jobs over a folder of lake tables (``<data_dir>/<table>.parquet``).

Each job is a function ``(spark, data_dir) -> DataFrame``. Jobs that store tables write
them under a fresh folder of the session's checkpoint directory and return what they
stored, read back.
"""
