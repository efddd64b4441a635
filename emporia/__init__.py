"""emporia: retail analytics as Spark DataFrame jobs.

Operators are plain functions from DataFrames to DataFrames. They clean and
reconcile a shop's raw tables, report on revenue, returns and conversion,
segment customers, recommend products, forecast revenue and score stockout
risk. Every operator builds a lazy logical plan; nothing is collected to the
driver except bounded scalars (quantile edges, month labels).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "schemas"]
