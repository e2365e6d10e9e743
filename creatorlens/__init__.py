"""Creator analytics on Spark.

Turns daily crawl drops of creator channels, posts and comments into daily
insight tables (account totals, per-type increments, popular and trending
rankings, keyword trends), merges crawled records into the stored content
table, and answers the dashboard, search, similar-content and chat reads that
are served from those tables.  Every job is a DataFrame function; nothing is
computed on the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]
