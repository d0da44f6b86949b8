"""sitrep: outbreak surveillance tables on Spark.

The package turns raw registers of an outbreak response (lab results, case
linelists, nested case documents, facility returns, household visits,
mortality and quarantine reports, daily test sheets, a public national
series and population tables) into cleaned registers and report tables.

Layout:

* ``sources``    - declared schemas, readers and writers.
* ``functions``  - column expressions (text cleaning, soft number parsing,
  date formats, ISO weeks, rates, the one-sample proportion test).
* ``operators``  - DataFrame operators (latest row per key, grids and
  calendars, rolling windows, reshaping, totals, summaries).
* ``plans``      - the report jobs, one module per register.
* ``streaming``  - incremental and streaming versions of the registers.
"""

__version__ = "0.1.0"
