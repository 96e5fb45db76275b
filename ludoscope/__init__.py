"""ludoscope: a PySpark engine for video-game catalogue and sales analytics.

It turns a raw sales snapshot and landed catalogue API responses into a
star schema (staging, dimensions, facts), keeps the catalogue current with
keyed merges and high-water-mark upserts, checks data contracts before
publishing, and answers the analytical questions asked of the marts.

Every job is a DataFrame plan; Spark decides how to run it.
"""

__version__ = "0.1.0"
