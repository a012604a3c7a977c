"""Continuous import: utterances arrive as a stream and calls follow."""
