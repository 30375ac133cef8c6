"""End-to-end jobs.

Each module holds DataFrame-level functions (tables in, a DataFrame out,
nothing executed) and ``*_job(spark, data_dir)`` entry points that load the
input tables from ``data_dir`` and return the job's result.  Jobs that must
write tables or documents do so below the session's shared checkpoint folder
(see :mod:`shelfscope.session`).
"""
