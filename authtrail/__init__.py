"""authtrail: account-activity analytics on Spark.

The library reads an authentication audit log (registrations, logins, email
verification and password resets) and the account tables, and builds reports,
account-state batch jobs, exports and streaming jobs from them.  Every
operator is a function from DataFrames to a lazy DataFrame; nothing collects
rows on the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
