"""House-price modelling on Spark: star schema, feature tables, training, tracking and scoring."""

__version__ = "0.1.0"
