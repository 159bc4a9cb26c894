"""Space weather: cleaning and aligning the four feeds, the weather star schema, and time-series reports."""
