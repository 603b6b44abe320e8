"""Batch warehouse for motor-racing results on Apache Spark.

Loads dated deliveries ("drops") of eight feeds, keeps processed tables
current through snapshot overwrites and keyed upserts, maintains four
presentation tables incrementally and answers standings, dominance,
lap-time and validation queries, all as DataFrame plans.
"""

__version__ = "0.1.0"
