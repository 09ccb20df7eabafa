"""Food-delivery order analytics on Spark, combining orders with shift, pay and menu data."""

__version__ = "0.1.0"
