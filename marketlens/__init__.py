"""marketlens: clean, model and decompose customer-marketing tables on Spark.

Operators are functions from DataFrame to DataFrame (``marketlens.operators``),
composed into jobs (``marketlens.plans``) and continuous jobs
(``marketlens.streaming``). Nothing collects a table to the driver.
"""

__version__ = "0.1.0"
