"""permitflow: building-permit analytics on Spark.

Cleans city and county permit reports, locates every permit through a cascade
of parcel and address lookups, measures dwelling units per acre with a
distributed point-in-polygon join, and summarizes single, duplex and
multi-dwelling construction by jurisdiction, region and year.

Every operator is a plain function from DataFrames to a DataFrame, so jobs
compose with ``DataFrame.transform`` and Catalyst plans them as a whole.
"""

__version__ = "0.1.0"
