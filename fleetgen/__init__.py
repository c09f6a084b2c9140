"""Generation analytics for a fleet of power plants, on Apache Spark.

``functions``  column expressions: parsing, exact rounding, calendar keys, scores
``operators``  DataFrame-to-DataFrame analytics
``models``     forecasting, estimation and classification models trained on the readings
``sources``    readers and writers for the feed, history, fetch log and reports
``jobs``       batch jobs that update stored tables or publish reports
``streaming``  checkpointed streams that keep stored tables up to date
``plans``      named queries, each taking a session and a data directory
"""

__version__ = "0.1.0"
