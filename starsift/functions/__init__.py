"""Column expressions for text, dates, ratings, categories and partition assignment."""
