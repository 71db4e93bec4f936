"""Ready-made jobs taking ``(spark, data_dir)``.

Each reads the ticketing tables from ``data_dir`` (one ``<table>.parquet`` per table), fixes
the job's standard parameters, and returns a DataFrame; jobs with side effects also write
their outputs under the session's checkpoint folder. Jobs whose result can be stated in
SQL carry that statement as a ``*_SQL`` constant beside them, used to check the job.
"""
