"""wardflow: cohort selection, outcome labelling, feature building and risk
modelling over intensive-care event tables, written as Spark DataFrame jobs.

Layers:

* ``sources``   - declared schemas, table access, CSV and stage-table sinks.
* ``functions`` - column expressions (code matching, clinical time arithmetic).
* ``operators`` - reusable DataFrame operators (interval joins, trailing
  windows, conditional pivots, size-checked broadcasts, exact ranking).
* ``plans``     - the study stages: cohort, outcome, features, preparation,
  evaluation and reports, each a ``DataFrame -> DataFrame`` function.
* ``models``    - classifiers (MLlib estimators and distributed custom fits).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - ready-to-run jobs of ``(spark, table_root)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
