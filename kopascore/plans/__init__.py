"""Whole jobs over a folder of input tables.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that also write output put it in a
fresh folder under ``spark.checkpoint.dir`` unless given a path.  Where a
job's result can be stated in SQL, the statement sits beside it as a
``*_SQL`` constant over views named after the input tables.
"""
