"""Cohort, pathway and incidence analytics for longitudinal clinical records on Spark.

The package is organised by layer:

* ``sources``   - readers with declared schemas, current-version selection, writers.
* ``functions`` - column expressions (labels, bit masks, number formatting, dates).
* ``operators`` - DataFrame -> DataFrame building blocks (cohorts, eras, pathways,
  incidence, distributions, covariates, chart layout, validation).
* ``plans``     - complete jobs that read a folder of tables and compose operators.
* ``streaming`` - incremental maintenance of current tables and outcome cohorts.
"""

from cohortlens.settings import StudySettings, PathwaySettings

__all__ = ["StudySettings", "PathwaySettings"]
