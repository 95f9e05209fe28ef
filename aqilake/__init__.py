"""aqilake: air-quality sensor analytics as Spark jobs.

Raw feed payloads become deduplicated hourly readings, readings roll up into
daily per-location aggregates, short coverage gaps are filled by linear
interpolation, lag and rolling features feed baseline and random-forest
forecasters, and forecasts drive a per-location alert state machine and the
dashboard reports.  Every operator is a ``DataFrame -> DataFrame`` function;
I/O lives in :mod:`aqilake.sources` and :mod:`aqilake.streaming`, and the
end-to-end jobs in :mod:`aqilake.plans`.
"""

from aqilake.session import build_session, scratch_base

__all__ = ["build_session", "scratch_base"]
