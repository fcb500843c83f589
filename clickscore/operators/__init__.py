"""Feature blocks and model operators over Spark DataFrames."""
