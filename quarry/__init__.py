"""quarry: batch and streaming data jobs on Spark.

Text statistics, log histograms, table profiling and cleaning, feature encoding, classifier
training and comparison, message publishing and stream scoring with quality metrics, and
batched image inference, each as DataFrame functions built on Spark SQL, Spark ML and
Structured Streaming.
"""

__version__ = "0.1.0"
