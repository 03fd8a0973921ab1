"""paysentry: fraud scoring of mobile-money transfers on Spark.

Batch (bronze -> silver -> gold), request tables and Structured Streaming
feeds share one set of feature, model and decision functions.
"""

__version__ = "0.1.0"
