"""Feature tables built on the star schema, with one row per competitor or per property."""
