"""Column expressions: text parsing, text formatting and time windows.

Everything here builds JVM-side Catalyst expressions, so it runs inside
whole-stage code generation and works on batch and streaming DataFrames alike.
"""
