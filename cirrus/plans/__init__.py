"""Named queries over a folder of raw tables, and whole jobs from input paths to output paths.

A query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<name>.parquet`` for
each raw table, and returns a lazy DataFrame. Some queries also store tables; they place them in a
fresh folder under the session's ``spark.checkpoint.dir`` unless a path is given.
"""
