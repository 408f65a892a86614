"""An order data warehouse on Spark: load daily order files exactly once, build sales marts and query them."""
