"""tallyhouse: a retail sales warehouse built on Spark DataFrames.

Sales transactions arrive as CSV objects and as exported JSON documents. They are
coerced to one typed record, merged by transaction id into a raw table, screened by
eight validity rules (failures go to a rejected table with a reason), loaded into a
star schema (customer, product and payment-method dimensions and a sales fact) and
summarised in three marts plus a set of business reports and data-quality checks.

Every step is a DataFrame-to-DataFrame function; reading and writing happen at the
edges (``tallyhouse.sources``), and ``tallyhouse.jobs`` wires the steps to tables in a
folder.
"""

__all__ = ["schemas"]
