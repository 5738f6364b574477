"""A Spark warehouse for live-event listings: loads landed pages into a history table, a star schema and reports."""

__version__ = "0.1.0"
