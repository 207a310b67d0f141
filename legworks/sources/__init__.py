"""Where data lives: the landing tables, the raw CSV landing area and the processed zone."""
