"""hydrolake: station time-series analytics for river-monitoring networks on Spark.

Quality-flagged 15-minute rain and hourly water levels are rolled up, aligned
and classified against effective-dated bed and bank heights, then summarised,
checked and maintained as DataFrame jobs.
"""

__version__ = "0.1.0"
