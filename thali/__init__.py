"""thali: a Spark-native warehouse for food-delivery order data.

The package loads staged or delivered order files, profiles and cleans them,
models them as a star schema (one fact table, five dimensions) and answers
headline KPIs and business reports. Every step is a lazy DataFrame function;
the heavy work runs as Spark joins, aggregations, windows and streams.
"""

__version__ = "0.1.0"
