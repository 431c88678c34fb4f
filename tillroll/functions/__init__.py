"""Column expressions for dirty text parsing, money arithmetic and CSV fields."""
