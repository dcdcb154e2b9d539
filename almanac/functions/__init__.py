"""Column expressions for text, numbers, local timestamps, wind labels and JSON documents.

Arguments are column names or SQL expressions. Each expression is parsed as a single SQL string, so
building a plan with many columns takes only a few JVM calls.
"""
