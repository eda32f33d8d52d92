"""fraudlab: labelled card-payment datasets on Spark.

Generates reproducible terminal and customer profiles, matches customers to
nearby terminals with a grid radius join, expands profiles into payment
histories, labels any payment table under three fraud scenarios (compromised
customer, compromised terminal, one-off large amount), validates and lands
raw CSV payment feeds, and reports on the result. Every job is a Spark
DataFrame plan; nothing is computed at import time.
"""

__version__ = "0.1.0"
