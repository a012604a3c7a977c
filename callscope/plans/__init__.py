"""Multi-stage jobs over the warehouse: import, assembly, analysis merge, report."""
