"""statemood: regional sentiment analysis and group statistics on Spark.

Geotagged posts are placed in first-level areas (nearest gazetteer place or
point-in-polygon), scored against a sentiment lexicon, and the resulting
(state, score) facts are ranked, tested, correlated with outside factors and
summarised with Bayesian and MCMC-diagnostic operators.  Every operator is a
DataFrame-to-DataFrame function that handles all groups in one Spark job.
"""

__all__ = ["session"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so UDFs run on executors
    where the package is not installed (only PySpark is needed there)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
