"""Read-only analytical queries on the warehouse for the fraud and data teams."""
