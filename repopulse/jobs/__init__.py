"""Job entry points taking (spark, tables folder) and returning DataFrames."""
