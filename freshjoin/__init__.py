"""Keep denormalized tables in sync with their normalized sources using Spark."""

__version__ = "0.1.0"
