"""The twelve warehouse models: four staging views, four marts and four reports."""
