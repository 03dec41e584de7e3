"""The named jobs. Each takes a SparkSession and the folder holding the raw
tables (one ``{name}.parquet`` dataset per table) and returns a DataFrame.

Where a job's result can be stated in plain SQL, the SQL sits beside the job
as a module constant named for what it computes; the tests run it in DuckDB
over the same tables and compare.
"""
