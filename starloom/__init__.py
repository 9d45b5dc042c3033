"""Load, audit and report on a dimensional sales warehouse with PySpark."""
