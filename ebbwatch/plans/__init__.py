"""End-to-end batch jobs that read the input tables and return a result.

Every job can be called as ``job(spark, data_dir)``, where ``data_dir`` holds one ``NAME.parquet``
per table. Jobs that write output also take ``output_dir``, which defaults to a new directory under
the session's shared working directory.
"""
