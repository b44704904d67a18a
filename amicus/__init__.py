"""amicus: social-network analytics on Apache Spark.

Friend lists, member profiles, their text uploads and two change feeds are turned into
mutual-friend reports, age rankings, graph metrics and streaming aggregates. Every job is a
DataFrame plan over Spark's built-in functions, so Catalyst prunes columns, pushes filters
to the scan and chooses join strategies, and adaptive execution splits skewed partitions.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
