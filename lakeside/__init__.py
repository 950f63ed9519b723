"""lakeside: a PySpark toolkit for loading, cleaning, checking, joining and
summarizing the tables and event feed of an online shop.

Every job is a plain function built from DataFrame operations.  Jobs that
read input take ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
file per table; the lower-level functions they are made of take DataFrames.
"""

__version__ = "0.1.0"
