"""pulseroll: daily product-activity rollups on Spark.

Reads news-feed and messenger events, computes each user's likes, views,
messages and distinct contacts per day, combines both services, and publishes
summaries by gender, operating system and age band, both crossed (the wide
summary) and one dimension at a time (the long summary).
"""

__version__ = "0.1.0"
