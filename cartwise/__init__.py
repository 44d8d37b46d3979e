"""cartwise: purchase and repurchase analytics on grocery order data with PySpark.

Operators in ``cartwise.operators`` take and return DataFrames; jobs in
``cartwise.plans`` and ``cartwise.streaming`` take a session and the location
of the raw tables.  See the README for the data model and how to run them.
"""
