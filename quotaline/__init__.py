"""quotaline: sales attribution and quota attainment on Spark.

Conforms customer records of several ERPs into one master, tags every billing
line with its rep and territory, stacks the lines with the monthly quota and
reports attainment by month, territory and rep. Everything is a DataFrame
transformation on Spark's public API.
"""

__version__ = "0.1.0"
