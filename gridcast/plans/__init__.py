"""End-to-end jobs over a folder of archive tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write
files put them in a fresh folder under the session's shared checkpoint
folder and return a report of what they wrote.
"""
