"""Column expressions shared by the models: time parts, ids and code texts."""
