"""Typed readers: declared table schemas, CSV, feed JSON, dBase files and GeoJSON layers."""
