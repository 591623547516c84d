"""Column expressions: built-in Spark functions composed into the shop's rules."""
