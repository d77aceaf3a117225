"""Job entry points. A job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the raw tables. Jobs that write output also take ``output_dir``, the root
of a ``Warehouse``. Reuse the same path to overwrite or resume an earlier run. If it is omitted,
the job writes to a new directory under the cluster's shared directory.
"""
