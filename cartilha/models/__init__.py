"""Statistical models of literacy.

Each model first reduces student records to sufficient statistics per school or municipality in one
aggregation. Fitting then iterates over those in Spark; only parameters are collected to the driver.
"""
