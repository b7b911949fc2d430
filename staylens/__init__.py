"""Housing-market analytics on Spark.

Loads short-term rental listings, their daily calendar and reviews together with
monthly long-term rent, home-value and inventory series; models them into a
mart; merges duplicate listings and hosts; checks keys; and publishes reports.
Every query is a DataFrame function that Catalyst plans and Spark executes.
"""

MARKETS = ("Austin", "Boston", "LA")
