"""quarry: analytics jobs on Spark DataFrames.

Batch and streaming web-log metrics, rating cleaning and neighbourhood
recommenders with offline evaluation, regression and GLM fits with their
diagnostics, Bayesian summaries, and image-segmentation dataset preparation.

Every job is a plain function from DataFrames to DataFrames.  ``plans``
holds ready-made jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value in Python tasks.

    Pandas UDFs defined here then run on executors that do not have the
    package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
