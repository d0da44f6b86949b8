"""Report jobs over the surveillance registers, one module per register.

Every job is a function ``(spark, root, ...) -> DataFrame`` where ``root`` is
the folder holding the landed registers (``<root>/<register>.parquet``), built
from DataFrame transformations in the same module that take and return
DataFrames, so they can be reused on other inputs (streams, test frames).
"""
