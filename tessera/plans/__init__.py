"""Named jobs over the project tables, one module per data domain.

Every public job takes ``(spark, tables_dir)``: the folder holding the tables as
``<name>.parquet``.  Jobs that publish results write below the session's shared
folder (see :mod:`tessera.session`) and return a DataFrame over what they wrote.
Module-level ``*_SQL`` constants state the same results in plain SQL over the
tables, for checking the jobs with an independent engine.
"""
