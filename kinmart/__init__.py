"""Customer identity resolution, contact cleansing and data-mart building on PySpark."""

__version__ = "0.1.0"
