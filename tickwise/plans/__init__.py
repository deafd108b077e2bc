"""The jobs and queries, each a function of ``(spark, folder, **parameters)``.

``folder`` holds the landed tables as ``<name>.parquet``. Jobs that write
take their output paths as arguments; when none is given they write under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""
