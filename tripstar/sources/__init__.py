"""Readers and writers: the input tables, the lake layers and the warehouse."""
