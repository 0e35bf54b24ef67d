"""Jobs over a folder of landed tables. Each public job takes (spark, base_dir, ...)."""
