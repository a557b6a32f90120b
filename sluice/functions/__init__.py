"""Column expressions: text comparison and cleansing, dates, measures, line parsing."""
