"""Spark jobs for timestamped, geotagged road-offence records.

The package turns raw camera-enforcement feeds into a typed violation table
and answers the usual questions about it: when, where and what kind of
offences happen, which map cells are unusually busy, how the points cluster,
and what vehicles the object detector saw in each camera frame.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the jobs in :mod:`roadwatch.plans` and
:mod:`roadwatch.streaming` add storage and checkpointing around them.
"""

from roadwatch.session import configure_session, work_dir

__all__ = ["configure_session", "work_dir"]
