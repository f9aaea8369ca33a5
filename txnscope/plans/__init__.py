"""Named queries: each function takes (spark, base folder of the tables) and returns a DataFrame."""
