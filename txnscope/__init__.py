"""txnscope: fraud analytics on Spark.

Profiles, validates, models, scores and explains highly imbalanced card
transaction tables and request streams with DataFrames, Spark ML and
Structured Streaming.
"""

__version__ = "0.1.0"
