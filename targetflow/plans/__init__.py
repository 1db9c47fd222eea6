"""Runnable jobs: each takes (spark, base_dir, parameters...) and returns a DataFrame.

``base_dir`` holds one Parquet dataset per table (``<name>.parquet``). The
keyword parameters default to ``defaults.py``, so every job can also run with
just a session and a folder.
"""
