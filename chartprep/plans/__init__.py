"""End-to-end jobs over a folder of upload tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that must leave a table
behind write it under the shared folder first and return what they wrote.
"""
