"""Tokenize documents and pack them into training sequences."""
