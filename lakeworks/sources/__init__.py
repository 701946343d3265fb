"""Readers for landed raw files: CSV lines, runs of JSON objects, delimited gzip parts, streams."""
