"""Complete jobs over a folder of tables, one function per report.

Every function takes ``(spark, tables_dir)`` (plus keyword parameters with
their documented defaults) and returns a lazy DataFrame; nothing is collected.
"""
