"""Jobs that build, merge, import and export the history.

Functions that take ``(spark, data_dir)`` are named queries over the tables in that directory. Any
results they publish are written to ``output``, which defaults to a new directory on shared storage.
"""
