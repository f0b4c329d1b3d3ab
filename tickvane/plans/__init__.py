"""Jobs: each reads a folder of Parquet tables and returns one result table.

Every job is a function ``(spark, tables_dir) -> DataFrame``. Jobs that must
leave files behind (exports, trade stores, archives, quarantines) write them
under a fresh folder in the session's shared checkpoint folder and return the
table read back from what they wrote.
"""
