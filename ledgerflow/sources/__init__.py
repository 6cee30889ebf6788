"""Readers with declared schemas, extract-state rules, storage and external sinks."""
