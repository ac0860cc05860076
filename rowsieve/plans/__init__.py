"""Built-in reports for the employee-contract feeds.

Each report takes a SparkSession and a data directory containing ``<table>.parquet`` for the tables
in ``rowsieve.sources.tables``, and returns a DataFrame. Reports that also write tables accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
