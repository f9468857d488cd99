"""Job entry points. Each takes a Spark session and a directory of raw Parquet tables.

Jobs that write output take an optional `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Where a job can be expressed in plain SQL, `sql/` holds the equivalent query under
the job's name, and the tests compare the two results.
"""
