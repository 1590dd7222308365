"""Registry of all predefined queries, keyed by name."""

from inspect import getmembers, isfunction

from riskloom.queries import (
    comparison,
    deliveries,
    evaluation,
    modelling,
    monitoring,
    operations,
    preparation,
    profiling,
    sampling,
    streams,
    training_sets,
)

_MODULES = (
    preparation,
    sampling,
    profiling,
    evaluation,
    comparison,
    monitoring,
    deliveries,
    training_sets,
    modelling,
    operations,
    streams,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
