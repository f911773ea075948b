"""Binary classifiers trained on Spark.

A learner is a function ``(examples, fits) -> models``. It receives all fit specs of a search at
once (every candidate on every fold), so that they can share each pass over the data.
"""
