"""Feed arrival models. Each is trained and applied with Spark and can be saved and loaded."""
