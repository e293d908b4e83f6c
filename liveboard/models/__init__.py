"""Models that detect missed internal text and predict call type, size and duration.

All are Spark ML linear models over hashed terms, so training and scoring run in the JVM and model
size does not grow with the data.
"""
