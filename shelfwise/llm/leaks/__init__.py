"""Benchmark contamination detection: find copied or paraphrased benchmark items in a corpus."""
