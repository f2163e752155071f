"""Readers and writers for input tables, JSON pages, xlsx workbooks, reports and output tables."""
