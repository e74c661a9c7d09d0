"""streamvault: keyed JSON event feeds to a Data Vault and a star schema, on Spark.

Layers, in order: topic -> bronze (raw envelopes) -> flatten (typed payloads)
-> vault (hubs, satellites, links) -> gold (dimensions and facts), with data
quality rules, schema-drift detection and load audit along the way.

Operators in :mod:`streamvault.operators` are pure ``DataFrame -> DataFrame``
functions of small frozen specs (:mod:`streamvault.model`).  Stage jobs in
:mod:`streamvault.plans` read and write tables.
"""

__version__ = "0.1.0"
