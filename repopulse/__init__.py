"""Analytics over the public activity archive of a code-hosting site, on Spark.

The archive is a feed of hourly shard files of JSON events. The library lands
them as tables, filters automated pushes, and computes the activity
dashboard's results (hourly volume, most-watched projects, hourly leaderboards
and heatmap cells) together with profiles, audits, streaming counterparts and
approximate variants. Every operator maps DataFrames to DataFrames.
"""
