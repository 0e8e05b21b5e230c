"""End-to-end batch jobs over the standard tables.

Each job takes a Spark session and the directory containing the tables, and returns a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a directory under
``spark.checkpoint.dir``. A ``.sql`` file named after a job independently specifies its expected result.
"""
