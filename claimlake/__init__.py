"""claimlake: a health-insurance claims lakehouse on Apache Spark.

Raw member, provider, diagnosis and claim feeds are landed as bronze tables,
cleaned and flattened into silver tables and summarised into gold reports
(fraud flags, member compliance, provider KPIs), plus a set of analytic,
data-quality, streaming and model-scoring jobs over the same tables.

Layout:

* ``functions``  column expressions (cleaning rules shared by batch and stream)
* ``operators``  reusable DataFrame transforms (dedup, explode, rules, graphs)
* ``sources``    file scans, raw table loading and catalog table lifecycle
* ``plans``      the bronze, silver and gold jobs and the reports built on them
* ``streaming``  Structured Streaming jobs over the claims file feed
"""

__version__ = "0.1.0"
