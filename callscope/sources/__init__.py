"""Readers and writers: source extracts, the warehouse and report export."""
