"""Runnable jobs.  Each public job takes ``(spark, data_dir)``: the folder
holding the input tables (``bronze_orders.parquet``, ``order_messages.parquet``,
...).  Jobs that write read their output location from the session (see
``orderlake.session``)."""
