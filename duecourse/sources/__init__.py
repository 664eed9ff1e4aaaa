"""Source table definitions and the CSV feeds that populate the two raw tables."""
