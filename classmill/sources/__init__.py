"""Readers, parsers and writers for the formats that the jobs consume and produce."""
