"""Batch jobs that write durable output. Each can be rerun without duplicating rows."""
