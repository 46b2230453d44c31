"""Table builders, reports and star-load jobs.

Every job here takes ``(spark, tables_dir, **parameters)``, reads the input tables it needs from
``tables_dir`` and returns a lazy DataFrame (or, for the load jobs, writes tables and returns a
report).  Nothing is collected to the driver unless a job's result is a small report.
"""
