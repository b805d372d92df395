"""A warehouse of social-channel posts and their images, built from Spark jobs."""

__version__ = "0.1.0"
