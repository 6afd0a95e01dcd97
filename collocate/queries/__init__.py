"""Ready-made queries over a data folder holding the corpus tables as Parquet.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the folder is expected to
hold ``eng_gram_lines``, ``heb_gram_lines``, ``gram_loads``, ``pair_judgments`` and
``run_requests`` (``<name>.parquet``). Jobs that write step tables or reports write them under
the session's shared checkpoint folder.
"""
