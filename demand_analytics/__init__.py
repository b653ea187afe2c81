"""Spark-native demand analytics for hotel bookings and retail product sales.

The library is a set of functions from Spark DataFrames to Spark DataFrames:

* ``sources``   - declared table schemas, file and database readers and writers
* ``functions`` - column expressions (strict date parsing, safe ratios, hashing)
* ``operators`` - cleaning, stay expansion, KPIs, series features, sales features,
  splits, evaluation, classifiers and forecasters
* ``plans``     - end-to-end jobs that read the tables under a folder and run a chain
  of operators, one function per job
* ``streaming`` - Structured Streaming jobs that keep current-state tables
"""

__version__ = "0.1.0"
