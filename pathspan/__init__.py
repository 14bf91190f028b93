"""PySpark jobs for ordered paths (marketing attribution) and date spans (jail custody)."""

__version__ = "0.1.0"
