"""Ship Python helpers to executors that do not have this package installed."""

from types import ModuleType

from pyspark import cloudpickle


def pickle_module_by_value(module: ModuleType) -> None:
    """Register ``module`` for pickling by value, so its code ships with each task that uses it.

    The module must not import anything else from this package.
    """
    cloudpickle.register_pickle_by_value(module)
