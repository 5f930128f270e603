"""The vault's model (which extract feeds which target) and the load runner."""
