"""Batch jobs composed from the operators: check-ins, headlines, academic reports."""
