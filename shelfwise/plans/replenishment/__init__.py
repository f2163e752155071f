"""The replenishment report, and the lists and matrices that it is built from."""
