"""Study-level jobs: each reads the tables of a study folder and runs operators.

Every job takes ``(spark, folder)`` where ``folder`` holds one Parquet dataset
per table (``<folder>/<table>.parquet``).  Jobs that write reports take an
optional ``out_dir``; without it they write under a fresh folder in the
session's shared working folder (``spark.checkpoint.dir``).
"""
