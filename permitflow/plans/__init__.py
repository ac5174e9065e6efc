"""Jobs over a permit data folder.

Each job takes ``(spark, root)`` -- a session and the folder holding one
``<table>.parquet`` per table -- and returns the result as a lazy DataFrame.
Jobs that also store results take an output folder as well.
"""
