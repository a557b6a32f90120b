"""sluice: a layered sales warehouse on Spark.

Raw CRM and ERP extracts land in a raw (bronze) layer, are cleansed into a
cleansed (silver) layer and published as a star schema (gold), with
data-quality checks on every layer.  Every step is a DataFrame operator
built from Spark built-ins.
"""

__version__ = "0.1.0"
