"""gymlytics: customer, sales and staff analytics for a fitness club, built on Spark.

Every job is a function from DataFrames (or a table folder) to a DataFrame, expressed
with the DataFrame API so Catalyst can prune columns, push filters into the Parquet scan
and plan shuffles. Nothing is collected to the driver.
"""

__version__ = "0.1.0"
