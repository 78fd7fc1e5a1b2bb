"""Structured Streaming jobs: continuous silver load, windowed aggregations and archive pickup."""
