"""The lake layer: one typed table per feed and the traffic mart, partitioned by year."""
