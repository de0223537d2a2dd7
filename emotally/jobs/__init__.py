"""Batch jobs that maintain stored tables. Each can be safely interrupted at any point and rerun."""
