"""Jobs.

Report-style jobs take ``(spark, tables_root)`` and return a DataFrame, where
``tables_root`` is the folder holding the project's tables as
``<name>.parquet``. Jobs that own an output (batch views, streaming sinks,
stored tables) write it under a fresh folder below ``spark.checkpoint.dir``
and return what they wrote, read back. The building blocks they use
(``run_batch``, ``run_backfill``, ``merge_staged_days``,
``upsert_box_register``, ``csv_to_topic``, ...) take DataFrames and explicit
paths, for production use.
"""
