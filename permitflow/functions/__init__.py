"""Column expressions: text, number and date parsing, and planar geometry.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside the JVM and stays vectorized.
"""
