"""Row-level business rules, as Spark column expressions."""
