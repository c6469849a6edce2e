"""trisketch: triangle counting on large graphs and frequency sketches on item streams, on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans and Tungsten runs the work. Randomness is always a
fixed function of explicit hash parameters or a seed, so every result is repeatable.
"""

__version__ = "0.1.0"
