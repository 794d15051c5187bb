"""Queries over the sensor tables: each takes ``(spark, folder)`` and returns a
DataFrame. ``folder`` holds the tables as ``<name>.parquet``.

Queries that run a streaming job write their outputs under a fresh folder in
the shared work folder (``heatline.session.new_run_dir``) and return the table
the job wrote. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the tests compare the two.
"""
