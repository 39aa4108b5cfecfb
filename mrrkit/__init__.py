"""mrrkit: monthly recurring revenue (MRR) from CRM and billing tables, on Spark.

The package is a set of DataFrame -> DataFrame operators (``mrrkit.operators``),
column expressions (``mrrkit.functions``), source readers and table publishing
(``mrrkit.sources``), jobs that read the sources and compose operators
(``mrrkit.plans``) and streaming / incremental maintenance (``mrrkit.streaming``).
"""

__version__ = "0.1.0"
