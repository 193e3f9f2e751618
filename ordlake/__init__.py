"""ordlake: data-quality-checked, layered batch analytics for an order lake on Spark.

Raw order batches are judged by value and foreign-key rules, rejects go to a
quarantine with every reason they failed, valid rows are joined to their
customer and product dimensions into a sales fact (silver), and the fact is
aggregated into business metrics (gold). Every step is a DataFrame plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
