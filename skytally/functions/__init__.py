"""Column expressions that use only Spark built-in functions, so they run entirely in the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
_Arguments = ParamSpec("_Arguments")


def reusable(build: Callable[_Arguments, Column]) -> Callable[_Arguments, Column]:
    """Memoize an expression builder per SparkContext. Calls with ``Column`` arguments bypass the cache.

    Each step of building an expression takes several Py4J calls, which streaming jobs would repeat every micro-batch.
    """
    cached_build = lru_cache(lambda context, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> Column:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


@reusable
def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; an existing ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value
