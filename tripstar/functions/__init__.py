"""Column expressions: geometry, geohash cells, reproducible draws and time parts.

All of them are compositions of Spark's built-in functions, so they run inside
whole-stage code generation with no Python in the hot path.
"""
