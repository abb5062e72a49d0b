"""martstar: a Spark-native sales warehouse.

Turns raw marketplace sales exports into a checked star schema (date, product,
location and channel dimensions around a sales fact) and reports revenue,
order value and cancellation rates over it. Every step is a DataFrame
transformation that Catalyst plans and the cluster executes.
"""

__version__ = "0.1.0"
