"""marketstar: a Spark-native analytics engine for online-marketplace exports.

Raw order, item, product, category, customer and seller exports are loaded
into raw tables, modelled as a star schema (three dimensions, two facts),
checked with a declarative data-quality suite and summarised by revenue,
delivery and location reports.  Every step is a Spark DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
