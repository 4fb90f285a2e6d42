"""Regime detection and early warning for panels of economic indicators, on Spark."""

__version__ = "0.1.0"
