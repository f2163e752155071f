"""Structured Streaming jobs that incrementally update state tables as input arrives.

Invoices can arrive months late and must still be counted, so no job sets a watermark. Every job's
final result is independent of arrival order, micro-batch boundaries and restarts.
"""
