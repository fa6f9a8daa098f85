"""gradeflow: layered batch analytics for school assessment data on Apache Spark.

Raw workbook rows become Bronze, cleaned and deduplicated entity tables become
Silver, and a star schema with dense surrogate keys becomes Gold. Declarative,
non-blocking quality rules quarantine failing rows, every stage outcome is
appended to an audit table, and reporting queries read the Gold fact.

Every operator is a function from DataFrames to DataFrames, so Catalyst plans
each job as a whole and the work scales out with the cluster.
"""

__version__ = "0.1.0"
