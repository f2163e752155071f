"""A trigram language model stored in sharded Elias-Fano tries."""
