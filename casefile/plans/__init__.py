"""Jobs that bind the operators to the patent tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.
"""
