"""starloom: a PySpark warehouse engine for CRM and ERP sales extracts.

It turns raw extracts (delivered as CSV lines or as typed raw tables) into a
clean layer and a sales star schema, with the data-quality checks and reports
that go with it.  Every rule is a Spark expression or DataFrame operator, so the
whole flow runs as distributed Spark jobs planned by Catalyst.

Layout:

* ``starloom.functions``  column rules (trim, decode, date parsing, repairs)
* ``starloom.operators``  relational operators (dedupe, validity ranges,
  surrogate keys, skew-aware lookups, quality checks, profiles)
* ``starloom.sources``    schemas, table readers, landing-line parsing and the
  layered warehouse catalog
* ``starloom.plans``      the clean-layer and star-schema builds, load jobs and
  reports
* ``starloom.streaming``  incremental and streaming loads
* ``starloom.queries``    one callable per named job, taking a session and the
  folder that holds the raw tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
