"""groovebase: batch and streaming analytics for a raw music-release catalogue on Spark."""

__version__ = "0.1.0"
