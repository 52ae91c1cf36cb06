"""DataFrame-to-DataFrame operators over the synced tables.

Every operator is a lazy Spark plan built from built-in functions, joins,
aggregations and windows; results never pass through the driver.
"""
