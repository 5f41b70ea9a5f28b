"""Batch jobs that combine sources and operators and can be rerun after an interruption."""
