"""urbanpulse: Spark-native analytics for municipal service requests.

The library turns landed service-request exports into weekly volume series
per category and neighbourhood, enriches them with weather, forecasts them at
every level of a city / neighbourhood / category hierarchy, evaluates the
forecasts and publishes report tables (rankings, heat points, change alerts).

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the jobs in :mod:`urbanpulse.plans` wire them into
the normalize, features, training, evaluation and report steps.
"""

from urbanpulse.session import configure, get_session, work_dir

__all__ = ["configure", "get_session", "work_dir"]
