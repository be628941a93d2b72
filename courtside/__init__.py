"""courtside: basketball game analytics on Spark.

Builds labelled game features from team game logs, loads landed web-service
responses into tables, trains and evaluates a home-win classifier on the
cluster and prices matchups against decimal odds. Every job is a function
from DataFrames (or a data folder) to DataFrames.
"""

__version__ = "0.1.0"
