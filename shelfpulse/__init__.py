"""Price and stock signals from grocery delivery storefronts, computed with Apache Spark."""

__version__ = "0.1.0"
