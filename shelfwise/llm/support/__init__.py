"""Shared operator utilities: document keys, scratch tables, skew handling and array kernels."""
