"""Column expressions: distance, calendar parts, harmonics and report text.

Everything here builds native Spark expressions, so it runs inside
whole-stage code generation with no Python worker.
"""
