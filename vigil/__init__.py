"""vigil: an early-warning engine for multi-entity vital-sign time series on Spark.

Every job is a lazy DataFrame plan. Raw monitor lines are read as text, cleaned,
regularised per recording, turned into rolling features and look-ahead labels,
and scored, thresholded and evaluated with Spark SQL and Spark ML.
"""

from vigil.config import TaskParams

__all__ = ["TaskParams"]
