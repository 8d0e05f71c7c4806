"""Analytics for a film-ratings service on Spark."""
