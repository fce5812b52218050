"""Column expressions: lenient parsing, text cleansing and splitting, calendar
fields."""
