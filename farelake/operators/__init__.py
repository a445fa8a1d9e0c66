"""Reusable DataFrame transformations designed for skewed keys and large inputs."""
