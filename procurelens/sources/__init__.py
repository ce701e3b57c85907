"""Readers of the raw inputs: XML documents, CSV records, gazetteer lines, databases, weather."""
